SELECT count(*) AS movies FROM ({backfilled}) WHERE movie_year > 2015
