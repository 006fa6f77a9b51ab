WITH g AS (SELECT DISTINCT movie_id, unnest(list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '')) AS genre FROM movies),
     r AS (SELECT g.genre, r.rating FROM ratings r JOIN g USING (movie_id) WHERE r.rating IS NOT NULL)
SELECT genre, count(*) AS n, avg(rating) AS mean, min(rating) AS min, quantile_cont(rating, 0.25) AS q1,
       quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3, max(rating) AS max FROM r GROUP BY genre
