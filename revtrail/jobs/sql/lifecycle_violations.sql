WITH steps AS (
    SELECT *, lag(rev) OVER trail AS previous_rev, lag(revtype) OVER trail AS previous_revtype
    FROM ${audit_snapshots}
    WINDOW trail AS (PARTITION BY entity_type, identifier ORDER BY rev)
)
SELECT entity_type, identifier, rev, revtype, previous_rev,
       CASE WHEN revtype IS NULL OR revtype NOT IN (0, 1, 2) THEN 'unknown_type'
            WHEN previous_rev IS NULL AND revtype <> 0 THEN 'no_creation'
            WHEN revtype IN (1, 2) AND previous_revtype = 2 THEN 'after_deletion'
            WHEN revtype = 0 AND previous_rev IS NOT NULL AND previous_revtype IS DISTINCT FROM 2 THEN 'created_twice'
       END AS violation
FROM steps
WHERE violation IS NOT NULL
