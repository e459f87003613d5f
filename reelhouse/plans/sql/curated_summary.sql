SELECT count(*) AS ratings, count(DISTINCT movie_id) AS movies, count(DISTINCT user_id) AS users,
       CASE WHEN count(*) > 0
            THEN CAST(count(*) AS DOUBLE) / (count(DISTINCT movie_id) * count(DISTINCT user_id)) END AS density
FROM ({dense_ratings})
