-- One row per distinct snapshot and field, with empty text as null.
SELECT DISTINCT entity_type, identifier, rev, revtype, column_name, nullif(value, '') AS new_value
FROM ${audit_cells}
WHERE column_name NOT IN ('identifier', 'rev', 'revtype') AND NOT ends_with(column_name, '_mod')
