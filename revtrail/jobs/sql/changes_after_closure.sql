WITH saves AS (
    SELECT 'event' AS entity_type, a.identifier, a.rev, e.collection_protocol_id AS cp_id
    FROM event_aud a JOIN protocol_events e USING (identifier)
    UNION
    SELECT 'requirement', identifier, rev, cpid FROM ${attach_requirement_context}
), matched AS MATERIALIZED (
    SELECT saves.*, p.rev AS protocol_rev, p.activity_status
    FROM saves ASOF JOIN protocol_aud p ON p.identifier = saves.cp_id AND p.rev < saves.rev
)
SELECT entity_type, identifier, rev, cp_id, protocol_rev, user_id, revtstmp
FROM matched LEFT JOIN revisions USING (rev)
WHERE activity_status = 'Closed'
