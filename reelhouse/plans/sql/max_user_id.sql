SELECT max(user_id) AS max_user_id FROM ratings
