WITH states AS (
    SELECT * REPLACE (CASE WHEN revtype IS DISTINCT FROM 2 THEN new_value END AS new_value) FROM ${field_cells}
), steps AS (
    SELECT *, lag(new_value) OVER trail AS old_value, row_number() OVER trail AS row_no
    FROM states
    WINDOW trail AS (PARTITION BY entity_type, identifier, column_name ORDER BY rev)
)
SELECT entity_type, identifier, rev,
       CASE WHEN revtype = 2 THEN 'delete' WHEN row_no = 1 THEN 'create' ELSE 'update' END AS change_kind,
       column_name, old_value, new_value, user_id, user_name, revtstmp
FROM steps LEFT JOIN revisions USING (rev) LEFT JOIN ${user_names} USING (user_id)
WHERE old_value IS DISTINCT FROM new_value
