-- What review_sample draws from, in commit order.
SELECT user_id, year(revtstmp) AS save_year, rev
FROM revisions SEMI JOIN ${audit_snapshots} USING (rev)
WHERE user_id IS NOT NULL AND revtstmp IS NOT NULL
ORDER BY rev
