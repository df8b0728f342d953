SELECT identifier, rev, title, short_title, principal_investigator_id, enrollment, activity_status,
       count(*) OVER protocol AS revision_count, revision_count = 1 AS is_new
FROM (SELECT DISTINCT * FROM protocol_aud)
WINDOW protocol AS (PARTITION BY identifier)
QUALIFY rev = max(rev) OVER protocol AND revtype IS DISTINCT FROM 2
