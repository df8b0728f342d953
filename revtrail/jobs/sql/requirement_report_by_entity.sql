SELECT cp_id, cpe_id, sr_id, column_name, old_value, new_value, rev, user_name, revtstmp
FROM ${requirement_history_cells}
WHERE grouped_by = 'entity' AND row_no > 1 AND old_value IS DISTINCT FROM new_value
  AND sr_id IN (SELECT identifier FROM requirements WHERE parent_specimen_id IS NOT NULL)
  AND NOT regexp_matches(column_name, 'mod|rev|time|user|identifier', 'i')
