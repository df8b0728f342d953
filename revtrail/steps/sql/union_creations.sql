SELECT * FROM ${entity_changes}
UNION ALL
SELECT identifier, NULL, NULL, rev, column_name, NULL, new_value, user_name, revtstmp
FROM ${protocol_history_cells}
WHERE row_count = 1 AND new_value IS NOT NULL
  AND column_name NOT IN ('IDENTIFIER', 'user_id') AND NOT regexp_matches(column_name, '^(mod|rev)', 'i')
