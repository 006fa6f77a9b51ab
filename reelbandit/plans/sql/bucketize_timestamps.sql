WITH b AS (SELECT max(ts)::DOUBLE AS hi FROM ratings)
SELECT user_id, movie_id, ts,
  CAST((SELECT count(*) FROM range(1000) t WHERE 0.0 + t.range * (b.hi - 0.0) / 999.0 <= r.ts) AS INTEGER) AS bucket
FROM ratings r, b
