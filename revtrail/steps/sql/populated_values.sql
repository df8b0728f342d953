SELECT identifier, rev, column_name, new_value
FROM ${field_cells}
WHERE entity_type = 'protocol' AND new_value IS NOT NULL
