SELECT p.user_id, m.movie_id, CAST(p.rating AS FLOAT) AS rating
FROM profiles p JOIN movies m ON m.title = p.title
WHERE p.rating IS NOT NULL
