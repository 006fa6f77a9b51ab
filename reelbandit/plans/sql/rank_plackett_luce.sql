WITH p AS (SELECT request_id, unnest(slate) AS movie_id, unnest(slate_scores) AS score FROM slate_log),
     b AS (SELECT request_id, movie_id, max(score) AS score FROM p WHERE score IS NOT NULL GROUP BY 1, 2),
     g AS (SELECT request_id, movie_id, score / 1.0 - ln(-ln((CAST(('0x' || substr(md5('0:' || request_id || ':' || movie_id), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0)) AS key FROM b)
SELECT request_id, CAST(rk AS INTEGER) AS rank, movie_id FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY key DESC, movie_id) AS rk FROM g) WHERE rk <= 5
