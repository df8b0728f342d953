-- The event history with repeated audit rows still repeated.
SELECT p.short_title, p.identifier AS cpid, e.collection_point_label, e.identifier AS cpe_id,
       a.* RENAME (collection_point_label AS aud_collection_point_label), author.user_name, r.revtstmp
FROM event_aud a
JOIN revisions r ON r.rev = a.rev
JOIN ${user_names} author ON author.user_id IS NOT DISTINCT FROM r.user_id
JOIN protocol_events e ON e.identifier = a.identifier
JOIN protocols p ON p.identifier = e.collection_protocol_id
