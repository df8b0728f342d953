WITH live AS (
    SELECT 'protocol' AS entity_type, identifier, 'short_title' AS column_name, short_title AS value FROM protocols
    UNION ALL
    SELECT 'event', identifier, unnest(['collection_protocol_id', 'collection_point_label']),
           unnest([collection_protocol_id::VARCHAR, collection_point_label])
    FROM protocol_events
    UNION ALL
    SELECT 'requirement', identifier, unnest(['collection_protocol_event_id', 'parent_specimen_id', 'spec_req_label']),
           unnest([collection_protocol_event_id::VARCHAR, parent_specimen_id::VARCHAR, spec_req_label])
    FROM requirements
), latest AS (
    SELECT * FROM ${audit_snapshots} QUALIFY rev = max(rev) OVER (PARTITION BY entity_type, identifier)
), issues AS (
    SELECT entity_type, identifier, rev,
           CASE WHEN rev IS NULL THEN 'never_audited'
                WHEN is_live AND revtype = 2 THEN 'deleted_but_live'
                WHEN is_live THEN 'value_differs'
                WHEN revtype IS DISTINCT FROM 2 THEN 'missing_live' END AS issue
    FROM latest
    FULL JOIN (SELECT DISTINCT entity_type, identifier, true AS is_live FROM live) USING (entity_type, identifier)
)
SELECT entity_type, identifier, issue, column_name, new_value AS audit_value, nullif(value, '') AS live_value,
       rev AS last_rev
FROM issues
JOIN ${field_cells} USING (entity_type, identifier, rev)
JOIN live USING (entity_type, identifier, column_name)
WHERE issue = 'value_differs' AND audit_value IS DISTINCT FROM live_value
UNION ALL
SELECT entity_type, identifier, issue, NULL, NULL, NULL, rev FROM issues WHERE issue <> 'value_differs'
