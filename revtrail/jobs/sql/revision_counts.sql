SELECT entity_type, identifier, count(*) AS revision_count, count(*) = 1 AS is_new,
       count(DISTINCT user_id) AS author_count, min(revtstmp) AS first_time, max(revtstmp) AS last_time
FROM ${audit_snapshots} LEFT JOIN revisions USING (rev)
GROUP BY entity_type, identifier
