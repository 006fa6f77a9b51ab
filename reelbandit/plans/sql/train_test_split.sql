WITH t AS (SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, movie_id, rating) AS position FROM ratings WHERE rating IS NOT NULL),
     s AS (SELECT user_id, position FROM t WHERE position >= 2),
     k AS (SELECT *, row_number() OVER (ORDER BY (CAST(('0x' || substr(md5('0:' || user_id || ':' || position), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0, user_id, position) AS rk,
             round_even(count(*) OVER () * 0.9, 0) AS ntrain FROM s)
SELECT user_id, CAST(position AS INTEGER) AS position, CASE WHEN rk <= ntrain THEN 'train' ELSE 'test' END AS split FROM k
