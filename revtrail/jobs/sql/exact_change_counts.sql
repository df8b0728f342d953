-- What approx_frequent_changes estimates.
SELECT column_name, old_value, new_value, count(*) AS change_count
FROM ${field_changes}
WHERE entity_type = 'requirement'
GROUP BY ALL
