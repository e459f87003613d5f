SELECT movie_id, title, genres, movie_year FROM movies
WHERE genres IS NOT NULL
  AND instr(lower(genres), 'action') > 0
  AND instr(lower(genres), 'comedy') = 0
  AND instr(lower(genres), 'animation') = 0
