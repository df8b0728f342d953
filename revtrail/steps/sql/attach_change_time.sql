SELECT identifier, rev, column_name, old_value, new_value, user_id, revtstmp
FROM ${field_changes} LEFT JOIN revisions USING (rev)
WHERE entity_type = 'protocol'
