SELECT a.*, r.user_id, r.revtstmp
FROM (SELECT DISTINCT * FROM ${normalize_missing}) a JOIN revisions r USING (rev)
