-- every profile user with every top movie whose title the profile does not list
SELECT u.user_id, t.movie_id
FROM (SELECT DISTINCT user_id FROM profiles) u, ({top_movies}) t
WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.user_id = u.user_id AND p.title = t.title)
