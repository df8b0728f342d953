SELECT DISTINCT * FROM requirement_aud
