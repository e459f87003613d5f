WITH d AS (
  SELECT CAST(floor(epoch_us(rated_at) / 86400000000) AS BIGINT) AS day_index, loaded_at
  FROM ratings WHERE rated_at IS NOT NULL
)
SELECT CAST(DATE '1970-01-01' + CAST(day_index AS INTEGER) AS DATE) AS day, count(*) AS ratings,
       count(*) FILTER (WHERE epoch_us(loaded_at) > (day_index + 2) * 86400000000) AS late_ratings
FROM d GROUP BY day_index
