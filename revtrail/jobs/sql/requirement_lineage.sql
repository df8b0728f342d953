WITH ends AS (
    SELECT *, CASE WHEN next_id IS NULL THEN 'rooted'
                   WHEN next_id IN (SELECT identifier FROM requirements) THEN 'loop'
                   ELSE 'orphaned' END AS status
    FROM ${requirement_ancestors}
    QUALIFY distance = max(distance) OVER (PARTITION BY identifier)
)
SELECT identifier, status, CASE WHEN status <> 'loop' THEN ancestor_id END AS root_id,
       CASE WHEN status <> 'loop' THEN distance END AS depth
FROM ends
