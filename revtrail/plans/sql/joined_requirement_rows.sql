-- The requirement history with repeated audit rows still repeated.
SELECT a.*, r.user_id, r.revtstmp, q.spec_req_label AS sr_name, e.identifier AS cpeid,
       e.collection_protocol_id AS cpid, author.user_name, status.value, kind.value AS specimen_type
FROM requirement_aud a
JOIN revisions r ON r.rev = a.rev
JOIN ${user_names} author ON author.user_id IS NOT DISTINCT FROM r.user_id
JOIN requirements q ON q.identifier = a.identifier
JOIN protocol_events e ON e.identifier = q.collection_protocol_event_id
JOIN coded_values status ON status.identifier IS NOT DISTINCT FROM a.pathological_status_id
JOIN coded_values kind ON kind.identifier IS NOT DISTINCT FROM a.specimen_type_id
