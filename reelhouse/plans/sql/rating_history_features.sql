WITH e AS (SELECT row_number() OVER () AS id, * FROM ({events}) WHERE reason IS NULL),
of_user AS (
  SELECT e.id, count(*) AS n, avg(CAST(k.rating AS DOUBLE)) AS mean
  FROM e JOIN e k ON k.user_id = e.user_id AND k.loaded_at < e.rated_at AND k.id <> e.id GROUP BY e.id),
of_movie AS (
  SELECT e.id, count(*) AS n, avg(CAST(k.rating AS DOUBLE)) AS mean
  FROM e JOIN e k ON k.movie_id = e.movie_id AND k.loaded_at < e.rated_at AND k.id <> e.id GROUP BY e.id)
SELECT user_id, movie_id, rating, rated_at, coalesce(u.n, 0) AS user_ratings, u.mean AS user_avg,
       coalesce(m.n, 0) AS movie_ratings, m.mean AS movie_avg
FROM e LEFT JOIN of_user u ON u.id = e.id LEFT JOIN of_movie m ON m.id = e.id
