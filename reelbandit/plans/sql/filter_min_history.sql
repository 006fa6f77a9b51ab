SELECT r.user_id, r.movie_id, r.rating, r.ts
FROM ratings r JOIN (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) >= 3) k USING (user_id)
