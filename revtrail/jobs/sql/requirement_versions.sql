WITH turns AS (
    SELECT DISTINCT identifier, rev, revtype, revtstmp
    FROM ${timed_requirement_steps}
    WHERE revtype = 2 OR previous_rev IS NULL OR previous_revtype = 2 OR old_value IS DISTINCT FROM new_value
), periods AS (
    SELECT identifier, rev, revtstmp AS valid_from,
           lead(revtstmp) OVER (PARTITION BY identifier ORDER BY revtstmp, rev) AS valid_to
    FROM turns
    QUALIFY revtype IS DISTINCT FROM 2
)
SELECT identifier, row_number() OVER (PARTITION BY identifier ORDER BY valid_from, rev) AS version_no, rev,
       valid_from, valid_to, valid_to IS NULL AS is_current, collection_protocol_event_id, parent_specimen_id,
       spec_req_label, pathological_status_id, specimen_type_id, quantity, storage_type, lead_time, print_label,
       activity_status, notes
FROM periods JOIN (SELECT DISTINCT * FROM ${normalize_missing}) USING (identifier, rev)
