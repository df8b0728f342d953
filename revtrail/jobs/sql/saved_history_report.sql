WITH steps AS (
    SELECT file_id, line_no, column_name, lag(value) OVER file AS old_value, value AS new_value,
           row_number() OVER file AS row_no
    FROM ${saved_history_cells}
    WHERE status = 'ok' AND line_no <> 0
    WINDOW file AS (PARTITION BY file_id, column_no ORDER BY line_no)
)
SELECT file_id, line_no, cp_id, cpe_id, sr_id, column_name, old_value, new_value, rev, user_name, revtstmp
FROM steps JOIN ${saved_history_records} USING (file_id, line_no)
WHERE row_no > 1 AND old_value IS DISTINCT FROM new_value
  AND NOT regexp_matches(column_name, 'mod|rev|time|user|identifier', 'i')
