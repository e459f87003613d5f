SELECT user_id, movie_id, rating FROM ratings
UNION ALL
{valid_resolved}
