WITH g AS (SELECT movie_id, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '') AS gs,
                  coalesce(TRY_CAST(regexp_extract(title, '\((\d{4})\)', 1) AS INTEGER), 0) AS year FROM movies),
     t AS (SELECT r.user_id, r.movie_id, r.rating, r.ts, g.gs, g.year,
             row_number() OVER (PARTITION BY r.user_id ORDER BY r.ts, r.movie_id, r.rating) AS position,
             count(*) OVER (PARTITION BY r.user_id) AS len
           FROM ratings r JOIN g USING (movie_id) WHERE r.rating IS NOT NULL),
     h AS (SELECT *, list(movie_id) OVER w AS hm, list(rating) OVER w AS hr, list(gs) OVER w AS hg FROM t
           WINDOW w AS (PARTITION BY user_id ORDER BY position ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)),
     ex AS (SELECT * FROM h WHERE position >= 2 AND len >= 3),
     k AS (SELECT ex.*, row_number() OVER (ORDER BY (CAST(('0x' || substr(md5('0:' || user_id || ':' || position), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0, user_id, position) AS rk,
             round_even(count(*) OVER () * 0.9, 0) AS ntrain FROM ex)
SELECT user_id, position, target_movie_id, target_rating, target_ts, target_year, target_genres, history_movie_ids FROM (
SELECT k.user_id, CAST(position AS INTEGER) AS position, movie_id AS target_movie_id, rating AS target_rating, ts AS target_ts,
       year AS target_year, CASE WHEN len(gs) = 0 THEN ['UNK'] ELSE gs END AS target_genres,
       (hm || list_transform(range(10), lambda i: CAST(0 AS BIGINT)))[1:10] AS history_movie_ids,
       CASE WHEN rk <= ntrain THEN 'train' ELSE 'validation' END AS split FROM k) WHERE split = 'validation'
