SELECT user_id, count(*) AS ratings_count FROM ({dense_ratings}) GROUP BY user_id
