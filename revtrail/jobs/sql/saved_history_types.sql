SELECT file_id, column_no, column_name,
       CASE WHEN count(value) FILTER (line_no <> 0) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '-?(0|[1-9][0-9]*)')) FILTER (line_no <> 0) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?(0|[1-9][0-9]*)(\.[0-9]+)?')) FILTER (line_no <> 0) THEN 'decimal'
            WHEN bool_and(value IS NULL OR as_time IS NOT NULL) FILTER (line_no <> 0) THEN 'timestamp'
            ELSE 'text' END AS inferred_type,
       count(*) FILTER (line_no <> 0 AND value IS NULL) AS missing_count
FROM ${saved_history_cells}
GROUP BY file_id, column_no, column_name
