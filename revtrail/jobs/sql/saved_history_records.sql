SELECT file_id, line_no,
       max(as_id) FILTER (column_name = 'cpid') AS cp_id,
       max(as_id) FILTER (column_name = 'cpeid') AS cpe_id,
       max(as_id) FILTER (column_name = 'IDENTIFIER') AS sr_id,
       max(as_id) FILTER (column_name = rev_column) AS rev,
       max(value) FILTER (column_name = 'User') AS user_name,
       max(as_time) FILTER (column_name = time_column) AS revtstmp
FROM ${saved_history_cells}
WHERE line_no <> 0
GROUP BY file_id, line_no
