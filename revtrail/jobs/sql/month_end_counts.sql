WITH candidates AS (
    SELECT *, unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM ${audit_snapshots} JOIN revisions USING (rev)
), states AS (
    SELECT * FROM candidates
    WHERE revtstmp < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month_start, entity_type, identifier ORDER BY revtstmp DESC, rev DESC) = 1
)
SELECT month_start, entity_type, activity_status, count(*) AS entity_count
FROM states
WHERE revtype IS DISTINCT FROM 2
GROUP BY ALL
