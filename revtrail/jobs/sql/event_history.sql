SELECT *, row_number() OVER (PARTITION BY cpid ORDER BY revtstmp NULLS LAST, rev, identifier) AS row_no
FROM (SELECT DISTINCT * FROM ${joined_event_rows})
