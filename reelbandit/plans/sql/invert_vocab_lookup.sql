WITH v AS (SELECT movie_id, row_number() OVER (ORDER BY CAST(movie_id AS VARCHAR)) AS i FROM (SELECT DISTINCT movie_id FROM movies))
SELECT r.movie_id, CAST(coalesce(v.i + 1, 0) AS INTEGER) AS idx, coalesce(v.movie_id, -1) AS decoded
FROM (SELECT DISTINCT movie_id FROM ratings) r LEFT JOIN v USING (movie_id)
