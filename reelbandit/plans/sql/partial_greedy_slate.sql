WITH c AS (SELECT DISTINCT request_id, unnest(candidates) AS movie_id FROM slate_log),
     s AS (SELECT request_id, movie_id,
             (CAST(('0x' || substr(md5('7:' || request_id || ':' || movie_id), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0 AS score,
             (CAST(('0x' || substr(md5('0:' || request_id || ':' || movie_id), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0 AS u FROM c),
     g AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movie_id) AS grk FROM s),
     o AS (SELECT *, CASE WHEN grk <= 8 THEN grk ELSE 8 + row_number() OVER (PARTITION BY request_id, grk <= 8 ORDER BY score / 1.0 - ln(-ln(u)) DESC, movie_id) END AS pos FROM g)
SELECT request_id, list(movie_id ORDER BY pos) FILTER (WHERE pos <= 16) AS slate FROM o GROUP BY request_id
