-- Each field of each snapshot beside its value in the entity's previous snapshot, in commit order.
SELECT *, lag(new_value) OVER trail AS old_value, lag(rev) OVER trail AS previous_rev
FROM ${field_cells}
WINDOW trail AS (PARTITION BY entity_type, identifier, column_name ORDER BY rev)
