SELECT movie_id, count(*) AS ratings_count, avg(CAST(rating AS DOUBLE)) AS ratings_avg
FROM ratings GROUP BY movie_id
