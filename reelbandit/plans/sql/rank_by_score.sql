WITH p AS (SELECT request_id, unnest(slate) AS movie_id, unnest(slate_scores) AS score FROM slate_log),
     b AS (SELECT request_id, movie_id, max(score) AS score FROM p WHERE score IS NOT NULL GROUP BY 1, 2)
SELECT request_id, CAST(rk AS INTEGER) AS rank, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movie_id) AS rk FROM b) WHERE rk <= 2
