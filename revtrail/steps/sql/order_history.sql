SELECT *, row_number() OVER (ORDER BY revtstmp NULLS LAST, rev, identifier) AS row_no
FROM (SELECT DISTINCT revtstmp, rev, identifier FROM ${joined_requirement_rows})
