SELECT a.*, user_id, revtstmp, user_name FROM event_aud a JOIN revisions USING (rev) JOIN ${user_names} USING (user_id)
