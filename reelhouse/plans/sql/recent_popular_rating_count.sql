SELECT count(*) AS ratings FROM ratings
WHERE movie_id IN (SELECT movie_id FROM ratings GROUP BY movie_id HAVING count(*) > 100)
  AND movie_id IN (SELECT movie_id FROM ({backfilled}) WHERE movie_year > 2015)
