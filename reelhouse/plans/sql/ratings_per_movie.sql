SELECT movie_id, count(*) AS ratings_count FROM ratings GROUP BY movie_id
