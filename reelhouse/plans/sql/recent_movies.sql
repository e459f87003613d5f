SELECT movie_id, title, movie_year FROM ({backfilled}) WHERE movie_year > 2015
