WITH points AS (
    SELECT identifier, rev, count(*)::INTEGER AS changed_fields
    FROM ${field_steps}
    WHERE entity_type = 'event' AND old_value IS DISTINCT FROM new_value
    GROUP BY identifier, rev
)
SELECT DISTINCT identifier, rev, changed_fields, collection_protocol_id,
       nullif(collection_point_label, '') AS collection_point_label, event_point, nullif(time_unit, '') AS time_unit,
       clinical_status_id, is_optional, nullif(activity_status, '') AS activity_status
FROM points JOIN event_aud USING (identifier, rev)
