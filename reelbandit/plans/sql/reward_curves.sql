WITH d AS (SELECT CAST(logged_ts AS DATE) AS day, coalesce(sum(chosen_value), 0.0) AS reward FROM slate_log GROUP BY 1)
SELECT day, reward, sum(reward) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative,
       avg(reward) OVER (ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS trailing_mean FROM d
