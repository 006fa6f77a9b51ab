WITH imp AS (SELECT unnest(slate) AS movie_id FROM slate_log),
     i AS (SELECT movie_id, count(*) AS impressions FROM imp GROUP BY movie_id),
     c AS (SELECT slate[chosen_index + 1] AS movie_id, count(*) AS clicks, sum(pow(chosen_index + 1, 1.3)) AS w
           FROM slate_log WHERE chosen_index < len(slate) GROUP BY 1)
SELECT i.movie_id, i.impressions, coalesce(c.clicks, 0) AS clicks, coalesce(c.w, 0.0) AS weighted_clicks FROM i LEFT JOIN c USING (movie_id)
