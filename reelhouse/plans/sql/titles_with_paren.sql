SELECT movie_id, title, genres, movie_year FROM movies WHERE instr(title, '(') > 0
