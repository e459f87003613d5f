SELECT user_id, movie_id, rating, rated_at, loaded_at FROM ratings
WHERE movie_id IN (SELECT movie_id FROM ratings GROUP BY movie_id HAVING count(*) > 100)
