WITH moments AS (
    SELECT *, unnest([TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01']) AS moment
    FROM ${field_cells} JOIN revisions USING (rev)
    WHERE entity_type = 'requirement'
), states AS (
    SELECT moment, identifier, column_name, new_value AS value
    FROM moments
    WHERE revtstmp < moment
    QUALIFY row_number() OVER (PARTITION BY moment, identifier, column_name ORDER BY revtstmp DESC, rev DESC) = 1
        AND revtype IS DISTINCT FROM 2
)
SELECT identifier,
       CASE WHEN earlier.moment IS NULL THEN 'added' WHEN later.moment IS NULL THEN 'removed' ELSE 'modified' END
           AS change_kind,
       column_name, earlier.value AS old_value, later.value AS new_value
FROM (FROM states WHERE year(moment) = 2023) earlier
FULL JOIN (FROM states WHERE year(moment) = 2024) later USING (identifier, column_name)
WHERE earlier.value IS DISTINCT FROM later.value
