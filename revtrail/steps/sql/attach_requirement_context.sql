SELECT a.identifier, a.rev, q.parent_specimen_id AS live_parent_id, q.spec_req_label AS sr_name,
       e.identifier AS cpeid, e.collection_protocol_id AS cpid
FROM requirement_aud a
JOIN requirements q ON q.identifier = a.identifier
JOIN protocol_events e ON e.identifier = q.collection_protocol_event_id
