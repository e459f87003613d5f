WITH plain AS (
  SELECT *, nullif(trim(regexp_replace(lower(nfc_normalize(title)),
    '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS plain
  FROM movies),
grouped AS (SELECT *, coalesce(plain, 'id ' || chr(0) || movie_id) AS own FROM plain),
merged AS (
  SELECT own, min(movie_id) AS movie_id, arg_min_null(title, movie_id) AS title,
         coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), []) AS titles,
         arg_min(genres, movie_id) AS genres, arg_min(movie_year, movie_id) AS movie_year,
         list_sort(list(DISTINCT movie_id)) AS merged_ids
  FROM grouped GROUP BY own),
log AS (
  SELECT own, count(*) AS n, avg(CAST(rating AS DOUBLE)) AS mean
  FROM ratings JOIN (SELECT DISTINCT movie_id, own FROM grouped) USING (movie_id) GROUP BY own)
SELECT movie_id, title, titles, genres, movie_year, merged_ids, coalesce(n, 0) AS ratings_count, mean AS ratings_avg
FROM merged LEFT JOIN log USING (own)
