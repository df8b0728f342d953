WITH pauses AS (
    SELECT *, revtstmp - lag(revtstmp) OVER (PARTITION BY user_id ORDER BY revtstmp, rev) AS pause
    FROM revisions
    WHERE user_id IS NOT NULL AND revtstmp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY revtstmp, rev) AS session_no
    FROM pauses
)
SELECT user_id, session_no, min(revtstmp) AS start_time, max(revtstmp) AS end_time,
       count(DISTINCT rev) AS revision_count, count(DISTINCT identifier) AS requirement_count
FROM numbered LEFT JOIN requirement_aud USING (rev)
GROUP BY user_id, session_no
