WITH states AS (
    SELECT entity_type, identifier, rev
    FROM ${audit_snapshots} JOIN revisions USING (rev)
    WHERE revtstmp < TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY entity_type, identifier ORDER BY revtstmp DESC, rev DESC) = 1
        AND revtype IS DISTINCT FROM 2
), q AS (
    SELECT DISTINCT * FROM requirement_aud JOIN states USING (identifier, rev) WHERE entity_type = 'requirement'
), e AS (
    SELECT DISTINCT * FROM event_aud JOIN states USING (identifier, rev) WHERE entity_type = 'event'
), p AS (
    SELECT DISTINCT * FROM protocol_aud JOIN states USING (identifier, rev) WHERE entity_type = 'protocol'
)
SELECT q.identifier AS sr_id, q.rev AS sr_rev, q.parent_specimen_id, q.spec_req_label, q.specimen_type_id, q.quantity,
       q.storage_type, q.collection_protocol_event_id AS cpe_id, e.collection_point_label, e.event_point,
       e.collection_protocol_id AS cp_id, p.short_title, p.activity_status AS protocol_status
FROM q
LEFT JOIN e ON e.identifier = q.collection_protocol_event_id
LEFT JOIN p ON p.identifier = e.collection_protocol_id
