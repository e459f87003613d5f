SELECT movie_id, count(*) AS ratings_count, avg(CAST(rating AS DOUBLE)) AS ratings_avg,
       max(loaded_at) AS last_loaded_at
FROM ratings GROUP BY movie_id
