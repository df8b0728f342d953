-- What approx_edit_intervals takes quantiles of, shortest first.
SELECT entity_type, year(revtstmp) AS save_year, date_sub('second', lag(revtstmp) OVER trail, revtstmp) AS seconds
FROM ${audit_snapshots} JOIN revisions USING (rev)
WHERE revtstmp IS NOT NULL
WINDOW trail AS (PARTITION BY entity_type, identifier ORDER BY revtstmp, rev)
QUALIFY seconds IS NOT NULL
ORDER BY seconds
