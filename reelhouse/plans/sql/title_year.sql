WITH p AS (
  SELECT movie_id, title,
         CAST(instr(title, '(') AS INTEGER) AS open_pos,
         CAST(instr(title, ')') AS INTEGER) AS close_pos
  FROM movies
), t AS (
  SELECT movie_id, open_pos, close_pos,
         CASE WHEN open_pos > 0 AND close_pos > open_pos
              THEN substring(title, open_pos + 1, close_pos - open_pos - 1) END AS year_text
  FROM p
)
SELECT movie_id, open_pos, close_pos, year_text,
       CASE WHEN trim(year_text, ' ') = '' THEN 0
            WHEN regexp_full_match(trim(year_text, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(year_text, ' ') AS INTEGER) END AS title_year
FROM t
