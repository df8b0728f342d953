WITH snapshots AS ${audit_snapshots},
pointers AS (
    SELECT 'protocol' AS entity_type, collection_protocol_id AS identifier FROM protocol_events
    UNION ALL
    SELECT 'event', collection_protocol_event_id FROM requirements
    UNION ALL
    SELECT 'requirement', parent_specimen_id FROM requirements
)
SELECT d.entity_type, d.identifier, d.rev, user_id, revtstmp,
       (SELECT arg_max(s.label, s.rev) FROM snapshots s
        WHERE s.entity_type = d.entity_type AND s.identifier = d.identifier AND s.rev <= d.rev AND s.label <> '')
           AS last_label,
       (SELECT count(*) FROM pointers p WHERE p.entity_type = d.entity_type AND p.identifier = d.identifier)
           AS live_dependents
FROM snapshots d LEFT JOIN revisions r ON r.rev = d.rev
WHERE d.revtype = 2
