WITH g AS (SELECT movie_id, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '') AS gs,
                  coalesce(TRY_CAST(regexp_extract(title, '\((\d{4})\)', 1) AS INTEGER), 0) AS year FROM movies),
     t AS (SELECT r.user_id, r.movie_id, r.rating, r.ts, g.gs, g.year,
             row_number() OVER (PARTITION BY r.user_id ORDER BY r.ts, r.movie_id, r.rating) AS position,
             count(*) OVER (PARTITION BY r.user_id) AS len
           FROM ratings r JOIN g USING (movie_id) WHERE r.rating IS NOT NULL),
     h AS (SELECT *, list(movie_id) OVER w AS hm, list(rating) OVER w AS hr, list(gs) OVER w AS hg FROM t
           WINDOW w AS (PARTITION BY user_id ORDER BY position ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)),
     ex AS (SELECT * FROM h WHERE position >= 2 AND len >= 3),
     sq AS (SELECT user_id, position, hm || [movie_id] AS hh, hr || [rating] AS hrr, least(len(hm), 10) AS n FROM ex),
     st AS (SELECT user_id, position, n, unnest(range(10)) AS t, hh, hrr FROM sq),
     steps AS (SELECT user_id, CAST(position AS INTEGER) AS position, CAST(t AS INTEGER) AS t, n,
                 CASE WHEN t < n THEN hh[t + 1] ELSE 0 END AS observation,
                 CASE WHEN t < n THEN hh[t + 2] ELSE 0 END AS action,
                 CASE WHEN t < n THEN hrr[t + 2] ELSE 0.0 END AS reward,
                 CASE WHEN t < n THEN 1.0 ELSE 0.0 END AS discount,
                 CAST(CASE WHEN t >= n THEN 0 WHEN t = n - 1 THEN 2 WHEN t = 0 THEN 0 ELSE 1 END AS INTEGER) AS step_type,
                 CASE WHEN t < n AND t >= n // 3 AND t < 2 * (n // 3) THEN 1.0 ELSE 0.0 END AS weight,
                 hrr
               FROM st)
SELECT user_id, position, t,
  CASE WHEN t < n THEN list_sum(list_transform(range(t, n), lambda j: hrr[j + 2] * pow(0.9, j - t))) ELSE 0.0 END AS g
FROM steps
