-- The observed columns of re_edit_risk.
SELECT identifier, count(DISTINCT rev) FILTER (is_past) AS past_snapshots,
       bool_or(NOT is_past AND revtstmp < TIMESTAMP '2024-07-01' + INTERVAL 180 DAY) AS saved_again
FROM (SELECT *, revtstmp < TIMESTAMP '2024-07-01' AS is_past FROM requirement_aud JOIN revisions USING (rev))
GROUP BY identifier
HAVING past_snapshots > 0 AND last(revtype ORDER BY revtstmp, rev) FILTER (is_past) IS DISTINCT FROM 2
