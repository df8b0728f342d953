WITH cells AS (
    SELECT *, row_no > 1 AND old_value IS DISTINCT FROM new_value AS changed
    FROM ${level_cells}
    WHERE grouped_by = 'protocol'
)
SELECT entity_type, count(*) FILTER (place = 1) AS history_rows, count(*) FILTER (changed) AS changes_found,
       count(*) FILTER (changed AND NOT regexp_matches(column_name, 'mod|rev|time|identifier|cpe_id', 'i'))
           AS changes_kept,
       0::BIGINT AS creation_rows
FROM (SELECT unnest(['protocol', 'event', 'requirement']) AS entity_type) LEFT JOIN cells USING (entity_type)
GROUP BY entity_type
