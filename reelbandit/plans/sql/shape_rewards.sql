SELECT user_id, movie_id, ts, rating,
  CASE rating WHEN 1 THEN 1.0 WHEN 2 THEN 2.0 WHEN 3 THEN 3.0 WHEN 4 THEN 4.0 WHEN 5 THEN 5.0 ELSE 0.0 END AS plain,
  CASE rating WHEN 1 THEN 0.0 WHEN 2 THEN 0.0 WHEN 3 THEN 1.0 WHEN 4 THEN 5.0 WHEN 5 THEN 5.0 ELSE 0.0 END AS scaled,
  CASE rating WHEN 4 THEN 1.0 WHEN 5 THEN 1.0 ELSE 0.0 END AS binary
FROM ratings
