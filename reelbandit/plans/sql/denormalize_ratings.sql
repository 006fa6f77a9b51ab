SELECT r.user_id, r.movie_id, r.rating, r.ts, v.gender, v.age, v.occupation, v.zip_code, m.title, m.genres
FROM ratings r JOIN viewers v USING (user_id) JOIN movies m USING (movie_id)
