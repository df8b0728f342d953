WITH protocol_rows AS (
    SELECT cp_id IN (SELECT identifier FROM ${new_entities}) AS is_creation FROM ${protocol_report}
)
SELECT 'protocol_report' AS report, count(*) FILTER (place = 1) AS history_rows,
       count(*) FILTER (row_no > 1 AND old_value IS DISTINCT FROM new_value) AS changes_found,
       (SELECT count(*) FROM protocol_rows WHERE NOT is_creation) AS changes_kept,
       (SELECT count(*) FROM protocol_rows WHERE is_creation) AS creation_rows
FROM ${protocol_history_cells}
UNION ALL
SELECT 'event_report', count(*) FILTER (place = 1),
       count(*) FILTER (row_no > 1 AND old_value IS DISTINCT FROM new_value), (SELECT count(*) FROM ${event_report}), 0
FROM ${event_history_cells}
WHERE grouped_by = 'protocol'
UNION ALL
SELECT 'requirement_report', count(*) FILTER (place = 1),
       count(*) FILTER (row_no > 1 AND old_value IS DISTINCT FROM new_value),
       (SELECT count(*) FROM ${requirement_report}), 0
FROM ${requirement_history_cells}
WHERE grouped_by = 'parent'
