-- rating rows of top movies by active users
SELECT user_id, movie_id, rating, rated_at, loaded_at FROM ratings
WHERE movie_id IN (SELECT movie_id FROM ({top_movies}))
  AND user_id IN (SELECT user_id FROM ({active_users}))
