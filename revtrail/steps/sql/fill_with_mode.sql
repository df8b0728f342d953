SELECT cp_id, lent_title AS cp_short_title, cpe_id, collection_point_label, sr_id, sr_name,
       rev, column_name, old_value, new_value, user_name, revtstmp
FROM ${level_changes}
WHERE grouped_by = 'protocol'
