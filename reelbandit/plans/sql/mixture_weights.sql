WITH s AS (SELECT request_id, CASE WHEN chosen_index = 0 THEN 'greedy' WHEN chosen_index BETWEEN 1 AND 4 THEN 'random' ELSE 'none' END AS policy,
                  coalesce(chosen_value, 0.0) AS reward, row_number() OVER (ORDER BY request_id) - 1 AS t, count(*) OVER () AS n FROM slate_log),
     pr AS (SELECT policy, count(*)::DOUBLE / max(n) AS prop FROM s GROUP BY policy),
     ps AS (SELECT p.policy, coalesce(sum(pow(0.99, s.n - 1 - s.t) * s.reward / pr.prop), 0.0) AS score
            FROM (SELECT unnest(['greedy', 'random', 'none']) AS policy) p LEFT JOIN s USING (policy) LEFT JOIN pr USING (policy) GROUP BY p.policy),
     mx AS (SELECT max(0.1 * score) AS m FROM ps)
SELECT policy, score, exp(0.1 * score - m) / (SELECT sum(exp(0.1 * score - m)) FROM ps, mx) AS weight FROM ps, mx
