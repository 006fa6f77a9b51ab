WITH c AS (SELECT DISTINCT request_id, unnest(candidates) AS movie_id FROM slate_log),
     u AS (SELECT request_id, movie_id,
             (CAST(('0x' || substr(md5('0:' || request_id || ':' || movie_id), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0 AS u FROM c),
     r AS (SELECT request_id, list(movie_id ORDER BY u, movie_id) AS l FROM u GROUP BY request_id)
SELECT request_id, (l[1:5] || list_transform(range(5), lambda i: 2147483647))[1:5] AS ranked FROM r
