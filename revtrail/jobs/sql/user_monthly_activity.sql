SELECT user_id, date_trunc('month', revtstmp)::DATE AS month_start, user_name,
       count(DISTINCT rev) AS revision_count, count(DISTINCT revtstmp::DATE) AS active_days,
       count(DISTINCT identifier) FILTER (entity_type = 'protocol') AS protocol_count,
       count(DISTINCT identifier) FILTER (entity_type = 'event') AS event_count,
       count(DISTINCT identifier) FILTER (entity_type = 'requirement') AS requirement_count
FROM revisions LEFT JOIN ${audit_snapshots} USING (rev) LEFT JOIN ${user_names} USING (user_id)
WHERE user_id IS NOT NULL AND revtstmp IS NOT NULL
GROUP BY ALL
