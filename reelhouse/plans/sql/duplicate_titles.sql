SELECT title, count(*) AS movies, list_sort(list(movie_id)) AS movie_ids
FROM movies GROUP BY title HAVING count(*) > 1
