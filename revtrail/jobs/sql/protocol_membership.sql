WITH event_states AS (
    SELECT DISTINCT identifier, rev, CASE WHEN revtype IS DISTINCT FROM 2 THEN collection_protocol_id END AS cp_id
    FROM event_aud
), requirement_states AS (
    SELECT DISTINCT identifier, rev,
           CASE WHEN revtype IS DISTINCT FROM 2 THEN collection_protocol_event_id END AS cpe_id
    FROM requirement_aud
), moments AS (
    -- Every revision at which a requirement, or an event that it was ever in, was saved.
    SELECT identifier, rev FROM requirement_states
    UNION
    SELECT q.identifier, e.rev
    FROM (SELECT DISTINCT identifier, cpe_id FROM requirement_states) q JOIN event_states e ON e.identifier = q.cpe_id
), places AS (
    SELECT 'event' AS entity_type, * FROM event_states
    UNION ALL
    SELECT 'requirement', m.identifier, m.rev, e.cp_id
    FROM moments m
    ASOF JOIN requirement_states q ON q.identifier = m.identifier AND q.rev <= m.rev
    ASOF LEFT JOIN event_states e ON e.identifier = q.cpe_id AND e.rev <= m.rev
), moves AS (
    SELECT * FROM places
    QUALIFY cp_id IS DISTINCT FROM lag(cp_id) OVER (PARTITION BY entity_type, identifier ORDER BY rev)
), live AS (
    SELECT 'event' AS entity_type, identifier, collection_protocol_id AS live_cp_id FROM protocol_events
    UNION ALL
    SELECT 'requirement', q.identifier, e.collection_protocol_id
    FROM requirements q JOIN protocol_events e ON e.identifier = q.collection_protocol_event_id
)
SELECT cp_id, entity_type, identifier, rev AS from_rev,
       lead(rev) OVER (PARTITION BY entity_type, identifier ORDER BY rev) AS to_rev, live_cp_id
FROM moves LEFT JOIN live USING (entity_type, identifier)
QUALIFY cp_id IS NOT NULL
