WITH RECURSIVE links AS (
    SELECT DISTINCT a.identifier AS cp_id, r.user_id
    FROM protocol_aud a JOIN revisions r USING (rev) JOIN app_users u ON u.identifier = r.user_id
), colleagues AS (
    SELECT DISTINCT one.user_id, other.user_id AS colleague FROM links one JOIN links other USING (cp_id)
), reached AS (
    SELECT user_id, user_id AS origin FROM colleagues GROUP BY user_id HAVING user_id = min(colleague)
    UNION
    SELECT colleague, origin FROM reached JOIN colleagues USING (user_id) WHERE colleague > origin
), members AS (
    SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id
), sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS user_count, count(DISTINCT cp_id) AS protocol_count
    FROM members JOIN links USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, user_count, protocol_count FROM members JOIN sizes USING (group_id)
