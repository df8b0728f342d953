WITH RECURSIVE changes AS (
    SELECT identifier, rev, column_name FROM ${field_changes} WHERE entity_type = 'requirement' AND revtype = 1
), total AS (
    SELECT count(DISTINCT (identifier, rev)) AS edits FROM changes
), items AS (
    SELECT *, count(*) OVER (PARTITION BY column_name) / (SELECT edits FROM total) AS single_support FROM changes
), subsets AS (
    SELECT identifier, rev, column_name AS last_name, column_name AS field_set, 1 AS set_size,
           single_support AS expected
    FROM items
    UNION ALL
    SELECT identifier, rev, column_name, field_set || ',' || column_name, set_size + 1, expected * single_support
    FROM subsets JOIN items USING (identifier, rev)
    WHERE column_name > last_name
)
SELECT field_set, set_size, count(*) AS edit_count, count(*) / (SELECT edits FROM total) AS support,
       count(*) / (SELECT edits FROM total) / any_value(expected) AS lift
FROM subsets
WHERE set_size >= 2
GROUP BY field_set, set_size
HAVING 100 * count(*) >= (SELECT edits FROM total)
