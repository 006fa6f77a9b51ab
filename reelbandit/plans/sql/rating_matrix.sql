SELECT user_id, movie_id, arg_max(rating, ts * 100 + rating) AS rating
FROM (SELECT user_id, movie_id, rating, ts FROM ratings WHERE rating IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1)
GROUP BY user_id, movie_id
