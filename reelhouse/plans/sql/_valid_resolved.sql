-- resolved rating rows of users whose profile is valid
SELECT p.user_id, m.movie_id, CAST(p.rating AS FLOAT) AS rating
FROM profiles p JOIN movies m ON m.title = p.title
WHERE p.rating IS NOT NULL
  AND p.user_id IN (SELECT user_id FROM profiles GROUP BY user_id
                    HAVING count(rating) >= 10
                       AND NOT coalesce(bool_or(rating < 0.5 OR rating > 5), false)
                       AND NOT coalesce(bool_or(rating % 0.5 <> 0), false))
