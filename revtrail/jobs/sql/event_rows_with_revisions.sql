-- What database_extract returns from a database that holds these tables.
SELECT a.*, r.user_id, r.revtstmp FROM event_aud a JOIN revisions r USING (rev)
