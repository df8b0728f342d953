WITH windows AS (
    SELECT user_id, rev, time_bucket(INTERVAL 5 MINUTE, revtstmp) - to_minutes(unnest([0, 5])) AS window_start
    FROM revisions
    WHERE user_id IS NOT NULL AND revtstmp IS NOT NULL
)
SELECT user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS revision_count,
       min(rev) AS min_rev, max(rev) AS max_rev
FROM windows
GROUP BY user_id, window_start
HAVING count(*) >= 15
