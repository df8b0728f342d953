WITH saves AS (
    SELECT entity_type, identifier, rev, bool_and(old_value IS NOT DISTINCT FROM new_value) AS unchanged
    FROM ${field_steps}
    WHERE revtype = 1 AND previous_rev IS NOT NULL
    GROUP BY entity_type, identifier, rev
)
SELECT entity_type, user_id, count(*) AS save_count, count(*) FILTER (unchanged) AS unchanged_count,
       unchanged_count / save_count AS unchanged_share
FROM saves LEFT JOIN revisions USING (rev)
GROUP BY entity_type, user_id
