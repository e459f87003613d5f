SELECT user_id, movie_id, rating, rated_at, loaded_at FROM ({events}) WHERE reason IS NULL
