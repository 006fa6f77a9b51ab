WITH g AS (SELECT DISTINCT movie_id, unnest(list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '')) AS genre FROM movies),
     r AS (SELECT r.*, g.genre FROM ratings r JOIN viewers v USING (user_id) JOIN g USING (movie_id)
           WHERE v.occupation = 4 AND r.rating IS NOT NULL)
SELECT CAST((year(to_timestamp(ts)) - 2018) * 12 + month(to_timestamp(ts)) - 1 AS INTEGER) AS month_index, genre,
       count(*) AS n, avg(rating) AS mean_rating FROM r GROUP BY 1, 2
