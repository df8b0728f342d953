SELECT identifier, rev, column_name, old_value, new_value, user_id,
       lead(rev) OVER field AS revert_rev, lead(user_id) OVER field AS revert_user_id
FROM ${field_changes} LEFT JOIN revisions USING (rev)
WHERE entity_type = 'requirement'
WINDOW field AS (PARTITION BY identifier, column_name ORDER BY rev)
QUALIFY revert_rev IS NOT NULL AND old_value IS NOT DISTINCT FROM lead(new_value) OVER field
