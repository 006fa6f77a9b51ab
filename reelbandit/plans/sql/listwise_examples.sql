WITH t AS (SELECT r.user_id, r.movie_id, r.rating,
             row_number() OVER (PARTITION BY r.user_id ORDER BY r.ts, r.movie_id, r.rating) AS position
           FROM ratings r WHERE r.rating IS NOT NULL AND r.movie_id IN (SELECT movie_id FROM movies)),
     w AS (SELECT user_id, (position - 1) // 3 AS list_index, list(movie_id ORDER BY rating DESC, position) AS ms,
             list(rating ORDER BY rating DESC, position) AS rs, count(*) AS c FROM t GROUP BY 1, 2)
SELECT user_id, CAST(list_index AS INTEGER) AS list_index, ms[1:2] AS movie_ids, rs[1:2] AS ratings FROM w WHERE c = 3
