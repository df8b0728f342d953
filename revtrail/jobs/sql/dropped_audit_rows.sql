WITH own_reasons AS (
    SELECT 'protocol' AS entity_type, a.identifier, a.rev,
           CASE WHEN u.identifier IS NULL THEN 'no_investigator' END AS own_reason
    FROM protocol_aud a LEFT JOIN app_users u ON u.identifier = a.principal_investigator_id
    UNION
    SELECT 'event', a.identifier, a.rev,
           CASE WHEN e.identifier IS NULL THEN 'no_live_entity' WHEN p.identifier IS NULL THEN 'no_live_owner' END
    FROM event_aud a
    LEFT JOIN protocol_events e ON e.identifier = a.identifier
    LEFT JOIN protocols p ON p.identifier = e.collection_protocol_id
    UNION
    SELECT 'requirement', a.identifier, a.rev,
           CASE WHEN q.identifier IS NULL THEN 'no_live_entity'
                WHEN e.identifier IS NULL THEN 'no_live_owner'
                WHEN status.identifier IS NULL THEN 'no_pathological_status'
                WHEN kind.identifier IS NULL THEN 'no_specimen_type' END
    FROM requirement_aud a
    LEFT JOIN requirements q ON q.identifier = a.identifier
    LEFT JOIN protocol_events e ON e.identifier = q.collection_protocol_event_id
    LEFT JOIN coded_values status ON status.identifier = a.pathological_status_id
    LEFT JOIN coded_values kind ON kind.identifier = a.specimen_type_id
)
SELECT entity_type, a.identifier, a.rev,
       CASE WHEN r.rev IS NULL THEN 'no_revision'
            WHEN u.identifier IS NULL THEN 'no_author'
            ELSE own_reason END AS reason
FROM own_reasons a
LEFT JOIN revisions r ON r.rev = a.rev
LEFT JOIN app_users u ON u.identifier = r.user_id
WHERE reason IS NOT NULL
