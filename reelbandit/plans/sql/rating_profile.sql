SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, median(rating) AS median_rating, sum(rating) AS total_reward FROM ratings
