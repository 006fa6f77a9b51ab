WITH u AS (SELECT user_id, count(*) c FROM ratings GROUP BY user_id),
     m AS (SELECT movie_id, count(*) c FROM ratings GROUP BY movie_id)
SELECT 'user' AS kind, count(*) AS n_keys, count(*) FILTER (WHERE c > 200) AS heavy_keys,
       (count(*) FILTER (WHERE c > 200))::DOUBLE / count(*) AS key_share,
       coalesce(sum(c) FILTER (WHERE c > 200), 0)::DOUBLE / sum(c) AS row_share FROM u
UNION ALL
SELECT 'movie', count(*), count(*) FILTER (WHERE c > 150), (count(*) FILTER (WHERE c > 150))::DOUBLE / count(*),
       coalesce(sum(c) FILTER (WHERE c > 150), 0)::DOUBLE / sum(c) FROM m
