WITH mv AS (SELECT movie_id, list_transform(range(1, 9), lambda t: coalesce(list_max(list_transform(list_filter(rs, lambda r: r.tag_id = t), lambda r: r.relevance)), 0.0)) AS v
           FROM (SELECT movie_id, list({'tag_id': tag_id, 'relevance': relevance}) AS rs FROM tag_relevance GROUP BY movie_id)),
     tl AS (SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id DESC, rating DESC) AS age,
                   count(*) OVER (PARTITION BY user_id) AS n, avg(rating) OVER (PARTITION BY user_id) AS mean
            FROM ratings WHERE rating IS NOT NULL),
     g AS (SELECT user_id, [CAST(n AS DOUBLE), mean] AS single, list(coalesce(v, list_transform(range(8), lambda i: 0.0)) ORDER BY age DESC) AS vs
           FROM tl LEFT JOIN mv USING (movie_id) WHERE age <= 10 GROUP BY user_id, n, mean)
SELECT user_id, list_concat(single, list_transform(range(1, 9), lambda i: list_avg(list_transform(vs, lambda v: v[i])))) AS pooled,
       list_transform(vs, lambda v: list_concat(single, v)) AS expanded FROM g
