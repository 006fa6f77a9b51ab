WITH m AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) AS new_movie_id FROM movies),
     u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS new_user_id FROM viewers)
SELECT u.new_user_id, m.new_movie_id, r.rating, r.ts FROM ratings r JOIN m USING (movie_id) JOIN u USING (user_id)
