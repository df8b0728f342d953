SELECT identifier, rev, column_name, old_value, new_value, user_id, revtstmp
FROM ${timed_requirement_steps}
WHERE previous_rev IS NOT NULL AND old_value IS DISTINCT FROM new_value
  AND revtstmp >= TIMESTAMP '2024-01-01' AND revtstmp < TIMESTAMP '2024-07-01'
