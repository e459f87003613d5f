SELECT u.user_id,
       CASE WHEN s.user_id IS NOT NULL THEN s.ratings_count ELSE u.ratings_count END AS ratings_count,
       CASE WHEN s.user_id IS NOT NULL THEN s.ratings_avg ELSE u.ratings_avg END AS ratings_avg
FROM ({active_users}) u
LEFT JOIN (SELECT user_id, count(*) AS ratings_count, avg(CAST(rating AS DOUBLE)) AS ratings_avg
           FROM ({dense_ratings}) GROUP BY user_id) s ON s.user_id = u.user_id
