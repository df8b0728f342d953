SELECT a.*, r.user_id, author.user_name, r.revtstmp, investigator.user_name AS principal_investigator
FROM (SELECT DISTINCT * FROM protocol_aud) a
JOIN revisions r ON r.rev = a.rev
JOIN ${user_names} author ON author.user_id IS NOT DISTINCT FROM r.user_id
JOIN ${user_names} investigator ON investigator.user_id IS NOT DISTINCT FROM a.principal_investigator_id
