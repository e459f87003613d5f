SELECT user_id, title, rating FROM profiles p
WHERE rating IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.title = p.title)
