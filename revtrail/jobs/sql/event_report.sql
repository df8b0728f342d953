SELECT cp_id, cp_short_title, cpe_id, collection_point_label, NULL::BIGINT AS sr_id,
       column_name, old_value, new_value, rev, user_name, revtstmp
FROM ${event_history_cells}
WHERE grouped_by = 'protocol' AND row_no > 1 AND old_value IS DISTINCT FROM new_value
  AND NOT regexp_matches(column_name, 'mod|rev|time', 'i')
