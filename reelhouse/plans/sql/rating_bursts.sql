WITH e AS (SELECT movie_id, rated_at, CAST(rating AS DOUBLE) AS rating FROM ({events}) WHERE reason IS NULL),
starts AS (
  SELECT movie_id, rated_at AS burst_start, count(*) OVER w AS burst_ratings, sum(rating) OVER w AS stars,
         count(*) OVER (PARTITION BY movie_id) AS n, sum(rating) OVER (PARTITION BY movie_id) AS total
  FROM e
  WINDOW w AS (PARTITION BY movie_id ORDER BY rated_at
               RANGE BETWEEN CURRENT ROW AND INTERVAL '86399 seconds' FOLLOWING)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY burst_ratings DESC, burst_start) AS place FROM starts)
SELECT movie_id, burst_start, burst_ratings, stars / burst_ratings AS burst_avg, n - burst_ratings AS other_ratings,
       CASE WHEN n > burst_ratings THEN (total - stars) / (n - burst_ratings) END AS other_avg
FROM ranked WHERE place = 1
