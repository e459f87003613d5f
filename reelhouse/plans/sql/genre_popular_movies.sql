SELECT movie_id, count(*) AS ratings_count FROM ratings
WHERE movie_id IN (SELECT movie_id FROM movies
                   WHERE genres IS NOT NULL AND instr(lower(genres), 'action') > 0
                     AND instr(lower(genres), 'comedy') = 0 AND instr(lower(genres), 'animation') = 0)
GROUP BY movie_id HAVING count(*) > 1000
