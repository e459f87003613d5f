SELECT user_id, movie_id, rating, {stand_in_score} AS score FROM ratings
