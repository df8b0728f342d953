SELECT identifier, column_name, rev AS first_rev, user_id AS first_user_id, new_value AS first_new_value,
       lead(rev) OVER field AS second_rev, lead(user_id) OVER field AS second_user_id,
       lead(new_value) OVER field AS second_new_value,
       date_sub('second', revtstmp, lead(revtstmp) OVER field) AS gap_seconds
FROM ${timed_requirement_steps}
WHERE previous_rev IS NOT NULL AND old_value IS DISTINCT FROM new_value
WINDOW field AS (PARTITION BY identifier, column_name ORDER BY revtstmp, rev)
QUALIFY first_user_id <> second_user_id AND lead(revtstmp) OVER field <= revtstmp + INTERVAL 900 SECOND
