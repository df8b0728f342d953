WITH cells AS (
    SELECT cp_id, place, previous_id <> cpe_id AS is_cross,
           old_value IS DISTINCT FROM new_value AND NOT regexp_matches(column_name, 'mod|rev|time', 'i') AS is_reported
    FROM ${event_history_cells}
    WHERE grouped_by = 'protocol' AND row_no > 1
)
SELECT cp_id, count(*) FILTER (place = 1) AS comparisons, count(*) FILTER (place = 1 AND is_cross) AS cross_comparisons,
       count(*) FILTER (is_reported) AS report_rows, count(*) FILTER (is_reported AND is_cross) AS cross_rows,
       cross_rows / nullif(report_rows, 0) AS cross_share
FROM cells
GROUP BY cp_id
