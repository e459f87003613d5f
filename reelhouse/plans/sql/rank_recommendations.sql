WITH s AS (
  SELECT c.user_id, c.movie_id, m.title, m.ratings_count, m.ratings_avg,
         (CAST(5 + c.movie_id % 3 AS DOUBLE) / 2
          + CAST(c.user_id % 3 - 1 AS DOUBLE) * CAST(c.movie_id % 5 - 2 AS DOUBLE) / 2
          + CAST(c.user_id % 2 AS DOUBLE) * 0.5) AS score
  FROM ({candidates}) c JOIN ({refreshed_movies}) m ON m.movie_id = c.movie_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, ratings_count DESC, movie_id) AS top_rank,
            row_number() OVER (PARTITION BY user_id ORDER BY score ASC, ratings_count DESC, movie_id) AS bottom_rank
  FROM s
)
SELECT user_id, 'top' AS list, CAST(top_rank AS INTEGER) AS rank, movie_id, title, score, ratings_count, ratings_avg
FROM r WHERE top_rank <= 20
UNION ALL
SELECT user_id, 'bottom' AS list, CAST(bottom_rank AS INTEGER) AS rank, movie_id, title, score, ratings_count, ratings_avg
FROM r WHERE bottom_rank <= 20
