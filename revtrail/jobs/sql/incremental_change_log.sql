SELECT identifier, rev, previous_rev, column_name, old_value, new_value
FROM ${field_changes}
WHERE entity_type = 'event'
