SELECT row_number() OVER (ORDER BY revtstmp NULLS LAST, rev, cp_id, place) AS line_no, report.*
FROM ${protocol_report} report
JOIN (SELECT DISTINCT column_name, place FROM ${protocol_history_cells}) USING (column_name)
