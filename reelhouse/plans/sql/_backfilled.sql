-- the catalog with movie_year backfilled from the first parenthesis pair of the title
WITH p AS (
  SELECT *, instr(title, '(') AS open_pos, instr(title, ')') AS close_pos FROM movies
), t AS (
  SELECT *, trim(CASE WHEN open_pos > 0 AND close_pos > open_pos
                      THEN substring(title, open_pos + 1, close_pos - open_pos - 1) END, ' ') AS yt
  FROM p
)
SELECT movie_id, title, genres,
       CAST(CASE WHEN open_pos > 0
                 THEN CASE WHEN yt = '' THEN 0
                           WHEN regexp_full_match(yt, '[+-]?[0-9]+') THEN TRY_CAST(yt AS INTEGER) END
                 ELSE movie_year END AS INTEGER) AS movie_year
FROM t
