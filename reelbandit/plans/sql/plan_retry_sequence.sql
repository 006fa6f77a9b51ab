WITH p AS (SELECT request_id, unnest(slate) AS movie_id, unnest(slate_scores) AS score FROM slate_log),
     b AS (SELECT request_id, movie_id, max(score) AS p FROM p WHERE score IS NOT NULL GROUP BY 1, 2),
     o AS (SELECT request_id, p, row_number() OVER (PARTITION BY request_id ORDER BY p DESC, movie_id) AS i FROM b),
     req AS (SELECT request_id, count(o.p) AS cnt FROM slate_log LEFT JOIN o USING (request_id) GROUP BY request_id),
     ms AS (SELECT request_id, unnest(range(0, least(3, cnt) + 1)) AS m FROM req),
     v AS (SELECT ms.request_id, ms.m,
             coalesce((SELECT sum(o1.p * coalesce((SELECT product(1 - o2.p) FROM o o2 WHERE o2.request_id = o1.request_id AND o2.i < o1.i), 1.0))
                       FROM o o1 WHERE o1.request_id = ms.request_id AND o1.i <= ms.m), 0.0)
             + coalesce((SELECT product(1 - o3.p) FROM o o3 WHERE o3.request_id = ms.request_id AND o3.i <= ms.m), 1.0) * (-0.2 * ms.m) AS value
           FROM ms)
SELECT request_id, CAST(arg_max(m, value * 1e0 - m * 1e-12) AS INTEGER) AS length, max(value) AS value FROM v GROUP BY request_id
