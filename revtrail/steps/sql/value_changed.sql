WITH edits AS (
    SELECT identifier, rev, coalesce(list(column_name) FILTER (old_value IS DISTINCT FROM new_value), []) AS changed
    FROM ${field_steps}
    WHERE entity_type = 'event' AND previous_rev IS NOT NULL
    GROUP BY identifier, rev
)
SELECT identifier, rev, 'collection_protocol_id' IN changed AS collection_protocol_id,
       'collection_point_label' IN changed AS collection_point_label, 'event_point' IN changed AS event_point,
       'time_unit' IN changed AS time_unit, 'clinical_status_id' IN changed AS clinical_status_id,
       'is_optional' IN changed AS is_optional, 'activity_status' IN changed AS activity_status
FROM edits
