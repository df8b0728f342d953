SELECT *, row_number() OVER (PARTITION BY identifier ORDER BY revtstmp NULLS LAST, rev) AS row_no
FROM ${protocol_history_rows}
