WITH a AS (
  SELECT movie_id, title, instr(title, '[') AS p1 FROM movies
), b AS (
  SELECT movie_id, title,
         CASE WHEN p1 > 0 AND instr(substring(title, p1 + 1), '[') > 0
              THEN p1 + instr(substring(title, p1 + 1), '[') ELSE 0 END AS p2
  FROM a
), c AS (
  SELECT movie_id, title, p2,
         CASE WHEN p2 > 0 AND instr(substring(title, p2 + 1), ']') > 0
              THEN p2 + instr(substring(title, p2 + 1), ']') ELSE 0 END AS q
  FROM b
)
SELECT movie_id,
       CASE WHEN p2 > 0 AND q > p2 THEN substring(title, p2 + 1, q - p2 - 1) END AS bracket_text
FROM c
