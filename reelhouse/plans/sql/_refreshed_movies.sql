-- top movies with count and average recomputed over the curated rows where any survive
SELECT t.movie_id, t.title, t.genres,
       CASE WHEN s.movie_id IS NOT NULL THEN s.ratings_count ELSE t.ratings_count END AS ratings_count,
       CASE WHEN s.movie_id IS NOT NULL THEN s.ratings_avg ELSE t.ratings_avg END AS ratings_avg
FROM ({top_movies}) t
LEFT JOIN (SELECT movie_id, count(*) AS ratings_count, avg(CAST(rating AS DOUBLE)) AS ratings_avg
           FROM ({dense_ratings}) GROUP BY movie_id) s ON s.movie_id = t.movie_id
