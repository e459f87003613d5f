-- Pearson correlation from whole sums of half stars, so that equal values stay equal
WITH r AS (SELECT user_id, movie_id, CAST(rating * 2 AS INTEGER) AS stars FROM ({current_ratings})),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n,
         CAST(n * sum(a.stars * b.stars) - sum(a.stars) * sum(b.stars) AS DOUBLE) AS c,
         CAST(n * sum(a.stars * a.stars) - sum(a.stars) * sum(a.stars) AS DOUBLE) AS va,
         CAST(n * sum(b.stars * b.stars) - sum(b.stars) * sum(b.stars) AS DOUBLE) AS vb
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id),
scored AS (
  SELECT movie_id, similar_movie_id, n AS common_users, sign(c) * sqrt(c * c / (va * vb)) AS similarity
  FROM pairs WHERE n >= 20 AND va > 0 AND vb > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id
    ORDER BY round(similarity, 12) DESC, common_users DESC, similar_movie_id) AS rank
  FROM scored)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_movie_id, similarity, common_users
FROM ranked WHERE rank <= 20
