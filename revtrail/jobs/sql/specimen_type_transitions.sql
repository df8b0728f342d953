WITH steps AS (
    SELECT identifier, lag(specimen_type_id) OVER (PARTITION BY identifier ORDER BY rev) AS old_type_id,
           specimen_type_id AS new_type_id
    FROM requirement_aud
    WHERE specimen_type_id IS NOT NULL
)
SELECT old_type_id, new_type_id, was.value AS old_type, now.value AS new_type, count(*) AS transition_count,
       count(DISTINCT steps.identifier) AS requirement_count,
       count(*) / sum(count(*)) OVER (PARTITION BY old_type_id) AS share
FROM steps
LEFT JOIN coded_values was ON was.identifier = old_type_id
LEFT JOIN coded_values now ON now.identifier = new_type_id
WHERE old_type_id <> new_type_id
GROUP BY old_type_id, new_type_id, was.value, now.value
