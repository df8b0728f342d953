WITH changes AS ${full_change_log}
SELECT identifier AS cp_id, * FROM changes WHERE entity_type = 'protocol'
UNION ALL
SELECT m.cp_id, c.*
FROM changes c JOIN ${protocol_membership} m USING (entity_type, identifier)
WHERE c.rev BETWEEN m.from_rev AND coalesce(m.to_rev, c.rev)
