-- Each line's unquoted fields, or null if the line is malformed.
SELECT file_id, line_no,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1),
           lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
       ) END AS fields
FROM history_lines
