-- users with more than 20 rating rows on the top movies, with their stats there
SELECT user_id, count(*) AS ratings_count, avg(CAST(rating AS DOUBLE)) AS ratings_avg
FROM ratings WHERE movie_id IN (SELECT movie_id FROM ({top_movies}))
GROUP BY user_id HAVING count(*) > 20
