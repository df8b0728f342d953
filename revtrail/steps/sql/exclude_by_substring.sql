SELECT identifier, rev, column_name, old_value, new_value
FROM ${field_changes}
WHERE entity_type = 'requirement' AND NOT regexp_matches(column_name, 'mod|rev|time|identifier|cpe_id', 'i')
