SELECT rev, column_name, new_value, count(*) AS requirement_count,
       count(DISTINCT coalesce(old_value, '')) AS old_value_count, user_id, revtstmp
FROM ${field_changes} LEFT JOIN revisions USING (rev)
WHERE entity_type = 'requirement' AND new_value IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
