-- one row per delivered event (equal user, movie, rating and time; nulls equal) with its
-- earliest arrival and the first rule it breaks, null when valid
SELECT user_id, movie_id, rating, rated_at, min(loaded_at) AS loaded_at,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN rating < 0.5 OR rating > 5 THEN 'out_of_range'
            WHEN CAST(rating AS DOUBLE) % 0.5 <> 0 THEN 'off_step'
            WHEN rated_at IS NULL THEN 'null_time'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS reason
FROM ratings
GROUP BY user_id, movie_id, rating, rated_at
