SELECT entity_type, identifier, rev, column_name, new_value, user_id, revtstmp
FROM ${field_cells} JOIN ${revision_counts} USING (entity_type, identifier) LEFT JOIN revisions USING (rev)
WHERE is_new AND new_value IS NOT NULL AND NOT regexp_matches(column_name, 'mod|rev')
