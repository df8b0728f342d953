SELECT a.*, r.user_id, r.revtstmp FROM requirement_aud a JOIN revisions r USING (rev)
