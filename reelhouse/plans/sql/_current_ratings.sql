-- the valid rating given last by each user to each movie, the highest of equally late ones
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS place
  FROM ({events}) WHERE reason IS NULL)
WHERE place = 1
