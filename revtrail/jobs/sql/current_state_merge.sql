SELECT identifier, rev, collection_protocol_event_id, parent_specimen_id, spec_req_label, pathological_status_id,
       specimen_type_id, quantity, storage_type, lead_time, print_label, activity_status, notes
FROM requirement_aud
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY rev DESC) = 1 AND revtype IS DISTINCT FROM 2
