SELECT user_id, movie_id, rating, rated_at, loaded_at, reason FROM ({events}) WHERE reason IS NOT NULL
