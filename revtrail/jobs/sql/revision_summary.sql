SELECT rev, r.rev IS NOT NULL AS is_logged, user_id, revtstmp,
       count(*) FILTER (entity_type = 'protocol') AS protocol_count,
       count(*) FILTER (entity_type = 'event') AS event_count,
       count(*) FILTER (entity_type = 'requirement') AS requirement_count,
       count(*) FILTER (revtype = 0) AS creation_count,
       count(*) FILTER (revtype = 2) AS deletion_count
FROM revisions r FULL JOIN ${audit_snapshots} USING (rev)
GROUP BY ALL
