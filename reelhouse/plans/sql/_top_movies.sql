-- the 500 most rated movies after 2015 outside Documentary and Animation, ties to the lower id
SELECT m.movie_id, m.title, m.genres, s.ratings_count, s.ratings_avg
FROM (SELECT movie_id, count(*) AS ratings_count, avg(CAST(rating AS DOUBLE)) AS ratings_avg
      FROM ratings GROUP BY movie_id) s
JOIN ({backfilled}) m ON m.movie_id = s.movie_id
WHERE m.movie_year > 2015 AND m.genres IS NOT NULL
  AND instr(lower(m.genres), 'documentary') = 0 AND instr(lower(m.genres), 'animation') = 0
ORDER BY s.ratings_count DESC, m.movie_id
LIMIT 500
