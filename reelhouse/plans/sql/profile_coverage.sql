WITH f AS (
  SELECT p.user_id, p.rating IS NOT NULL AS rated,
         EXISTS (SELECT 1 FROM movies m WHERE m.title = p.title) AS exact,
         EXISTS (SELECT 1 FROM movies m
                 WHERE lower(regexp_replace(m.title, '^\s+|\s+$', '', 'g'))
                     = lower(regexp_replace(p.title, '^\s+|\s+$', '', 'g'))) AS near
  FROM profiles p
)
SELECT user_id, count(*) AS listed, count(*) FILTER (WHERE rated) AS rated,
       count(*) FILTER (WHERE rated AND exact) AS matched,
       count(*) FILTER (WHERE rated AND NOT exact) AS unmatched,
       count(*) FILTER (WHERE rated AND NOT exact AND near) AS near_misses
FROM f GROUP BY user_id
