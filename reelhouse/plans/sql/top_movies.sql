{top_movies}
