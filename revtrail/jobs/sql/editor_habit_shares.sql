-- The observed columns of editor_profiles.
WITH bulk AS (
    SELECT rev FROM requirement_aud GROUP BY rev HAVING count(DISTINCT identifier) >= 5
)
SELECT user_id, count(*) AS revision_count, avg((isodow(revtstmp) > 5)::INTEGER) AS weekend_share,
       avg((hour(revtstmp) NOT BETWEEN 6 AND 17)::INTEGER) AS night_share,
       avg((rev IN (SELECT rev FROM bulk))::INTEGER) AS bulk_share
FROM revisions
WHERE user_id IS NOT NULL AND revtstmp IS NOT NULL
GROUP BY user_id
HAVING count(*) >= 10
