SELECT * REPLACE (
    nullif(spec_req_label, '') AS spec_req_label, nullif(storage_type, '') AS storage_type,
    nullif(activity_status, '') AS activity_status, nullif(notes, '') AS notes
)
FROM requirement_aud
