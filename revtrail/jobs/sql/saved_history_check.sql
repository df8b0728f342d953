WITH lines AS ${saved_history_lines},
headers AS (
    SELECT file_id, fields AS header FROM lines WHERE line_no = 0 AND len(list_distinct(fields)) = len(fields)
), files AS (
    SELECT file_id, header, count(*) FILTER (line_no <> 0) AS record_count,
           count(*) FILTER (len(fields) IS DISTINCT FROM len(header)) AS bad_records,
           CASE WHEN 'REV' IN header THEN 'REV' WHEN 'rev' IN header THEN 'rev' END AS rev_column,
           CASE WHEN 'time' IN header THEN 'time' WHEN 'revtstmp' IN header THEN 'revtstmp' END AS time_column
    FROM lines LEFT JOIN headers USING (file_id)
    GROUP BY file_id, header
)
SELECT file_id,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN NOT list_has_all(header, ['IDENTIFIER', 'cpid', 'cpeid', 'User'])
                 OR rev_column IS NULL OR time_column IS NULL THEN 'missing_column'
            WHEN bad_records > 0 THEN 'unreadable'
            WHEN record_count = 0 THEN 'empty'
            WHEN record_count = 1 THEN 'single_row'
            ELSE 'ok' END AS status,
       record_count, rev_column, time_column
FROM files
