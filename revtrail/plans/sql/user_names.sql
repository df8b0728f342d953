SELECT identifier AS user_id, first_name || ' ' || last_name AS user_name
FROM app_users
