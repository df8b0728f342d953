-- The distinct snapshots of all three levels, with the columns that the levels have in common.
SELECT 'protocol' AS entity_type, identifier, rev, revtype, activity_status, short_title AS label FROM protocol_aud
UNION
SELECT 'event', identifier, rev, revtype, activity_status, collection_point_label FROM event_aud
UNION
SELECT 'requirement', identifier, rev, revtype, activity_status, spec_req_label FROM requirement_aud
