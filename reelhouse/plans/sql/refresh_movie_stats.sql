{refreshed_movies}
