SELECT * FROM ${field_steps} WHERE previous_rev IS NOT NULL AND old_value IS DISTINCT FROM new_value
