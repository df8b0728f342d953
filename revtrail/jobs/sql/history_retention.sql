WITH snapshots AS (
    SELECT DISTINCT identifier, rev, revtstmp, coalesce(revtstmp < TIMESTAMP '2023-07-01', false) AS is_old
    FROM requirement_aud LEFT JOIN revisions USING (rev)
)
SELECT identifier, rev, revtstmp,
       CASE WHEN NOT is_old THEN 'keep'
            WHEN row_number() OVER (PARTITION BY identifier, is_old ORDER BY revtstmp DESC, rev DESC) = 1
                THEN 'baseline'
            ELSE 'archive' END AS disposition
FROM snapshots
