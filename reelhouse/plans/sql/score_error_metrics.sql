WITH s AS (
  SELECT CAST(rating AS DOUBLE) AS rating, {stand_in_score} AS score FROM ratings
  WHERE rating IS NOT NULL
)
SELECT count(*) AS rows, sqrt(avg((rating - score) * (rating - score))) AS rmse,
       CASE WHEN var_pop(rating) > 0
            THEN 1 - avg((rating - score) * (rating - score)) / var_pop(rating) END AS r2
FROM s
