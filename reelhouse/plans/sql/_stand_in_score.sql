(CAST(5 + movie_id % 3 AS DOUBLE) / 2 + CAST(user_id % 3 - 1 AS DOUBLE) * CAST(movie_id % 5 - 2 AS DOUBLE) / 2 + CAST(user_id % 2 AS DOUBLE) * 0.5)
