WITH flags AS (
    SELECT DISTINCT entity_type, identifier, rev, column_name[:-5] AS column_name, TRY_CAST(value AS INTEGER) AS flag
    FROM ${audit_cells}
    WHERE ends_with(column_name, '_mod')
)
SELECT entity_type, identifier, rev, column_name, flag, old_value IS DISTINCT FROM new_value AS changed
FROM ${field_steps} JOIN flags USING (entity_type, identifier, rev, column_name)
WHERE revtype = 1 AND previous_rev IS NOT NULL AND flag IS DISTINCT FROM changed::INTEGER
