WITH changes AS (
    SELECT e.collection_protocol_id AS cp_id, e.identifier AS cpe_id, c.identifier, c.rev, r.user_id
    FROM ${field_changes} c
    JOIN requirements q ON q.identifier = c.identifier
    JOIN protocol_events e ON e.identifier = q.collection_protocol_event_id
    LEFT JOIN revisions r ON r.rev = c.rev
    WHERE c.entity_type = 'requirement' AND e.collection_protocol_id IS NOT NULL
)
SELECT CASE grouping(cp_id, cpe_id) WHEN 0 THEN 'event' WHEN 1 THEN 'protocol' ELSE 'total' END AS grain, cp_id, cpe_id,
       count(*) AS change_count, count(DISTINCT identifier) AS requirement_count,
       count(DISTINCT rev) AS revision_count, count(DISTINCT user_id) AS author_count
FROM changes
GROUP BY ROLLUP (cp_id, cpe_id)
