WITH snapshots AS (
    SELECT DISTINCT identifier, rev, revtstmp, user_id AS recorded_by,
           CASE WHEN revtype IS DISTINCT FROM 2 THEN principal_investigator_id END AS investigator
    FROM protocol_aud JOIN revisions USING (rev)
    WHERE revtstmp IS NOT NULL
), handovers AS (
    SELECT * FROM snapshots
    QUALIFY investigator IS DISTINCT FROM lag(investigator) OVER (PARTITION BY identifier ORDER BY revtstmp, rev)
), runs AS (
    SELECT *, lead(revtstmp) OVER (PARTITION BY identifier ORDER BY revtstmp, rev) AS end_time FROM handovers
)
SELECT identifier AS cp_id, row_number() OVER (PARTITION BY identifier ORDER BY revtstmp, rev) AS tenure_no,
       investigator AS principal_investigator_id, user_name AS investigator_name, revtstmp AS start_time, end_time,
       recorded_by
FROM runs LEFT JOIN ${user_names} ON user_id = investigator
WHERE investigator IS NOT NULL
