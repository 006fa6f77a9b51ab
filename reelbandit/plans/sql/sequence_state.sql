WITH mv AS (SELECT movie_id, [coalesce(max(relevance) FILTER (WHERE tag_id = 1), 0.0), coalesce(max(relevance) FILTER (WHERE tag_id = 2), 0.0),
                 coalesce(max(relevance) FILTER (WHERE tag_id = 3), 0.0), coalesce(max(relevance) FILTER (WHERE tag_id = 4), 0.0),
                 coalesce(max(relevance) FILTER (WHERE tag_id = 5), 0.0), coalesce(max(relevance) FILTER (WHERE tag_id = 6), 0.0),
                 coalesce(max(relevance) FILTER (WHERE tag_id = 7), 0.0), coalesce(max(relevance) FILTER (WHERE tag_id = 8), 0.0)] AS v
           FROM tag_relevance GROUP BY movie_id),
     tl AS (SELECT r.user_id, r.movie_id, r.rating, row_number() OVER (PARTITION BY r.user_id ORDER BY r.ts, r.movie_id, r.rating) AS step
            FROM ratings r WHERE r.rating IS NOT NULL AND r.movie_id IN (SELECT movie_id FROM movies)),
     tv AS (SELECT tl.*, mv.v FROM tl LEFT JOIN mv USING (movie_id)),
     hh AS (SELECT *, list_filter(list(v) OVER (PARTITION BY user_id ORDER BY step ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), lambda x: x IS NOT NULL) AS pv FROM tv),
     st AS (SELECT user_id, CAST(step AS INTEGER) AS step, movie_id AS obs, rating, v IS NOT NULL AS has_v,
              list_transform(range(8), lambda i: CASE WHEN len(pv) = 0 THEN 0.0 ELSE list_sum(list_transform(pv, lambda x: x[i + 1])) / len(pv) END) AS s
            FROM hh WHERE step >= 2),
     ds AS (SELECT user_id, CAST(step AS INTEGER) AS step, movie_id AS observed_action_id,
              list_transform(range(8), lambda j: CASE WHEN len(pv) = 0 THEN 0.0 ELSE
                list_sum(list_transform(pv, lambda x, i: x[j + 1] * pow(0.8, len(pv) - i))) / list_sum(list_transform(pv, lambda x, i: pow(0.8, len(pv) - i))) END) AS s
            FROM hh WHERE step >= 2)
SELECT * FROM ds
