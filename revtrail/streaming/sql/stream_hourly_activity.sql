SELECT entity_type, date_trunc('hour', revtstmp) AS hour_start, count(*) AS snapshot_count,
       count(*) FILTER (revtype = 0) AS creation_count, count(*) FILTER (revtype = 1) AS edit_count,
       count(*) FILTER (revtype = 2) AS deletion_count
FROM ${audit_snapshots} JOIN revisions USING (rev)
WHERE revtstmp IS NOT NULL
GROUP BY ALL
