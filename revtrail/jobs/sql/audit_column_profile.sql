WITH audit_columns AS (
    SELECT 'protocol' AS entity_type, column_name, column_type FROM (DESCRIBE protocol_aud)
    UNION ALL
    SELECT 'event', column_name, column_type FROM (DESCRIBE event_aud)
    UNION ALL
    SELECT 'requirement', column_name, column_type FROM (DESCRIBE requirement_aud)
)
SELECT entity_type, column_name, count(rev) AS row_count, count(rev) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       (max(length(value)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM audit_columns LEFT JOIN ${audit_cells} USING (entity_type, column_name)
GROUP BY entity_type, column_name
