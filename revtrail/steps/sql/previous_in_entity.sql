SELECT identifier, rev, lag(rev) OVER trail AS previous_rev,
       lag(collection_protocol_id) OVER trail AS previous_collection_protocol_id,
       lag(nullif(collection_point_label, '')) OVER trail AS previous_collection_point_label,
       lag(event_point) OVER trail AS previous_event_point,
       lag(nullif(time_unit, '')) OVER trail AS previous_time_unit,
       lag(clinical_status_id) OVER trail AS previous_clinical_status_id,
       lag(is_optional) OVER trail AS previous_is_optional,
       lag(nullif(activity_status, '')) OVER trail AS previous_activity_status
FROM (SELECT DISTINCT * FROM event_aud)
WINDOW trail AS (PARTITION BY identifier ORDER BY rev)
