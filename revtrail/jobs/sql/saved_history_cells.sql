-- One row per field of the readable files, their headers included.
WITH lines AS ${saved_history_lines},
cells AS (
    SELECT files.*, line.line_no, generate_subscripts(header.fields, 1)::INTEGER AS column_no,
           unnest(header.fields) AS column_name, nullif(unnest(line.fields), '') AS value
    FROM ${saved_history_check} files
    JOIN lines line ON line.file_id = files.file_id
    JOIN lines header ON header.file_id = files.file_id AND header.line_no = 0
    WHERE status IN ('ok', 'single_row', 'empty')
)
SELECT *, CASE WHEN regexp_full_match(value, '-?(0|[1-9][0-9]*)') THEN TRY_CAST(value AS BIGINT) END AS as_id,
       CASE WHEN length(value) = 19 AND TRY_CAST(value AS TIMESTAMP)::VARCHAR = value
            THEN TRY_CAST(value AS TIMESTAMP) END AS as_time
FROM cells
