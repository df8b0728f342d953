SELECT entity_type, column_name, count(*) AS comparisons,
       count(*) FILTER (old_value IS NULL AND new_value IS NOT NULL) AS set_count,
       count(*) FILTER (old_value IS NOT NULL AND new_value IS NULL) AS cleared_count,
       count(*) FILTER (old_value <> new_value) AS replaced_count,
       count(DISTINCT identifier) FILTER (old_value IS DISTINCT FROM new_value) AS entity_count,
       (set_count + cleared_count + replaced_count) / comparisons AS change_rate
FROM ${field_steps}
WHERE revtype = 1 AND previous_rev IS NOT NULL
GROUP BY entity_type, column_name
