WITH g AS (SELECT movie_id, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '') AS gs FROM movies),
     r AS (SELECT r.user_id, g.gs FROM ratings r JOIN g USING (movie_id) WHERE r.rating IS NOT NULL),
     tot AS (SELECT user_id, count(*) AS t FROM r GROUP BY user_id),
     e AS (SELECT user_id, unnest(list_distinct(gs)) AS genre FROM r),
     c AS (SELECT user_id, genre, count(*) AS n FROM e WHERE genre <> '(no genres listed)' GROUP BY 1, 2)
SELECT user_id, CAST(rk AS INTEGER) AS rank, genre, n, share FROM (
  SELECT c.user_id, row_number() OVER (PARTITION BY c.user_id ORDER BY n DESC, genre COLLATE "C") AS rk, genre, n, n::DOUBLE / t AS share
  FROM c JOIN tot USING (user_id)) WHERE rk <= 5
