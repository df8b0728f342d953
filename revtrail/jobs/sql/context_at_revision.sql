SELECT q.identifier, q.rev, q.cpe_id, e.rev AS event_rev, e.collection_point_label AS label_then,
       live.collection_point_label AS label_now, e.collection_protocol_id AS cp_id, p.short_title AS title_then
FROM (SELECT DISTINCT identifier, rev, collection_protocol_event_id AS cpe_id FROM requirement_aud) q
ASOF LEFT JOIN event_aud e ON e.identifier = q.cpe_id AND e.rev <= q.rev
ASOF LEFT JOIN protocol_aud p ON p.identifier = e.collection_protocol_id AND p.rev <= q.rev
LEFT JOIN protocol_events live ON live.identifier = q.cpe_id
