WITH changes AS (
    SELECT *, CASE WHEN revtstmp >= '2024-07-01' AND change_kind <> 'create' THEN user_id END AS suspect
    FROM ${full_change_log}
), undone AS (
    SELECT suspect AS user_id, entity_type, identifier, column_name, count(*) AS change_count, min(rev) AS first_rev,
           first(old_value ORDER BY rev) AS restore_value
    FROM changes WHERE suspect IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT u.*, last(c.new_value ORDER BY c.rev) AS current_value,
           min(c.rev) FILTER (c.rev > u.first_rev AND c.suspect IS DISTINCT FROM u.user_id) AS conflict_rev
    FROM undone u JOIN changes c USING (entity_type, identifier, column_name) GROUP BY ALL
)
SELECT *, CASE WHEN restore_value IS NOT DISTINCT FROM current_value THEN 'keep'
               WHEN conflict_rev IS NOT NULL THEN 'review' ELSE 'restore' END AS action
FROM judged
