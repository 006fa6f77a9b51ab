SELECT user_id, movie_id, rating, ts FROM ratings WHERE rating IS NOT NULL AND rating >= 4.0
