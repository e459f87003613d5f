SELECT * FROM (
  SELECT user_id, movie_id, rating, rated_at, loaded_at,
         rating >= 0.5 AND rating <= 5 AS in_range,
         CAST(rating AS DOUBLE) % 0.5 = 0 AS on_step
  FROM ratings WHERE rating IS NOT NULL
) t
WHERE NOT in_range OR NOT on_step
