SELECT identifier, rev, user_id, revtstmp,
       list(struct_pack(column_name, old_value, new_value) ORDER BY column_name) AS changes
FROM ${field_changes} LEFT JOIN revisions USING (rev)
WHERE entity_type = 'event'
GROUP BY identifier, rev, user_id, revtstmp
