WITH steps AS (
    SELECT *, previous_rev IS NOT NULL AND old_value IS DISTINCT FROM new_value AS changed
    FROM ${field_steps}
    WHERE entity_type = 'requirement'
), fields AS (
    SELECT identifier, column_name, last(new_value ORDER BY rev) AS current_value,
           count(*) FILTER (changed) AS change_count, coalesce(max(rev) FILTER (changed), min(rev)) AS set_in
    FROM steps
    GROUP BY identifier, column_name
    HAVING last(revtype ORDER BY rev) IS DISTINCT FROM 2
)
SELECT identifier, column_name, current_value, change_count, set_in AS rev, user_id, revtstmp
FROM fields LEFT JOIN revisions ON revisions.rev = fields.set_in
