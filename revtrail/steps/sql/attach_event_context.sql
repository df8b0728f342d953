SELECT a.identifier, a.rev, e.collection_point_label, p.identifier AS cpid, p.short_title
FROM event_aud a
JOIN protocol_events e ON e.identifier = a.identifier
JOIN protocols p ON p.identifier = e.collection_protocol_id
