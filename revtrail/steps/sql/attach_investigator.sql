SELECT a.*, user_name AS principal_investigator
FROM protocol_aud a JOIN ${user_names} ON user_id = a.principal_investigator_id
