SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, movie_id, rating) AS INTEGER) AS position,
       movie_id, rating, ts
FROM ratings WHERE rating IS NOT NULL
