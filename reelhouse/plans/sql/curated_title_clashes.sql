SELECT title, count(*) AS movies, list_sort(list(movie_id)) AS movie_ids
FROM ({top_movies}) GROUP BY title HAVING count(*) > 1
