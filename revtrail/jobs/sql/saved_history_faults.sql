WITH lines AS ${saved_history_lines},
headers AS (
    SELECT file_id, fields AS header FROM lines WHERE line_no = 0 AND len(list_distinct(fields)) = len(fields)
), records AS (
    SELECT * FROM lines JOIN headers USING (file_id) WHERE line_no <> 0
), cells AS (
    SELECT file_id, line_no, header, unnest(header) AS column_name, nullif(unnest(fields), '') AS text
    FROM records WHERE len(fields) = len(header)
), keys AS (
    SELECT *, CASE WHEN column_name IN ('time', 'revtstmp')
                   THEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                        AND year(try_cast(text AS TIMESTAMP)) > 0
                   ELSE regexp_full_match(text, '-?(0|[1-9]\d*)') AND try_cast(text AS BIGINT) IS NOT NULL END AS is_valid
    FROM cells
    WHERE column_name IN ('cpid', 'cpeid', 'IDENTIFIER', if('REV' IN header, 'REV', 'rev'),
                          if('time' IN header, 'time', 'revtstmp'))
)
SELECT file_id, line_no,
       CASE WHEN fields IS NULL THEN 'malformed' WHEN len(fields) < len(header) THEN 'too_few_fields'
            ELSE 'too_many_fields' END AS fault,
       NULL::VARCHAR AS column_name, line_text AS text
FROM records JOIN history_lines USING (file_id, line_no) WHERE len(fields) IS DISTINCT FROM len(header)
UNION ALL
SELECT file_id, line_no, if(text IS NULL, 'missing_key', 'invalid_value'), column_name, text
FROM keys WHERE is_valid IS NOT TRUE AND (text IS NOT NULL OR column_name IN ('IDENTIFIER', 'REV', 'rev'))
