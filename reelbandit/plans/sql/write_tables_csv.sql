SELECT 'movies' AS "table", count(*) AS n_rows FROM movies
UNION ALL SELECT 'viewers', count(*) FROM viewers
UNION ALL SELECT 'ratings', count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND movie_id IN (SELECT movie_id FROM movies) AND user_id IN (SELECT user_id FROM viewers))
