SELECT user_id, count(*) AS ratings_count, count(DISTINCT movie_id) AS distinct_movies,
       max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
