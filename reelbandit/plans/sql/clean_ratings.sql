SELECT user_id, movie_id, rating, ts,
  CAST(user_id AS VARCHAR) || '-' || CAST(movie_id AS VARCHAR) || '-' || CAST(ts AS VARCHAR) || '-' || printf('%.1f', rating) AS row_key,
  count(*) AS n
FROM ratings
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  AND movie_id IN (SELECT movie_id FROM movies) AND user_id IN (SELECT user_id FROM viewers)
GROUP BY user_id, movie_id, rating, ts
