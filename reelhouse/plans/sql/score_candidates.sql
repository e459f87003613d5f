SELECT user_id, movie_id, {stand_in_score} AS score FROM ({candidates})
