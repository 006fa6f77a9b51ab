WITH s AS (SELECT *, [len(step_type), len(observation), len(chosen_arm_features), len(action), len(next_step_type), len(reward), len(discount)] AS sz,
                  list_transform(observation, lambda o: o.observation_batch) AS ctx,
                  list_transform(chosen_arm_features, lambda o: o.chosen_arm_features_batch) AS arm FROM trajectory_log),
     f AS (SELECT batch_id,
             CASE WHEN list_max(sz) <> list_min(sz) THEN list_max(sz) ELSE 0 END AS length_n,
             len(list_filter(range(list_max(sz)), lambda i: (i < len(ctx) AND (ctx[i + 1] IS NULL OR len(ctx[i + 1]) <> 6))
                                                       OR (i < len(arm) AND (arm[i + 1] IS NULL OR len(arm[i + 1]) <> 4)))) AS width_n,
             len(list_filter(range(list_max(sz)), lambda i: (i < len(reward) AND (reward[i + 1] IS NULL OR isnan(reward[i + 1])))
                                                       OR (i < len(ctx) AND (ctx[i + 1] IS NULL OR list_bool_or(list_transform(ctx[i + 1], lambda v: v IS NULL OR isnan(v)))))
                                                       OR (i < len(arm) AND (arm[i + 1] IS NULL OR list_bool_or(list_transform(arm[i + 1], lambda v: v IS NULL OR isnan(v))))))) AS nan_n,
             len(list_filter(action, lambda a: a IS NULL OR a < 0 OR a > 19)) AS action_n,
             len(list_filter(discount, lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 1)) AS discount_n
           FROM s)
SELECT 'length' AS rule, count(*) FILTER (WHERE length_n > 0) AS n_rows, CAST(coalesce(sum(length_n), 0) AS BIGINT) AS n_elements FROM f
UNION ALL SELECT 'width', count(*) FILTER (WHERE width_n > 0), CAST(coalesce(sum(width_n), 0) AS BIGINT) FROM f
UNION ALL SELECT 'nan', count(*) FILTER (WHERE nan_n > 0), CAST(coalesce(sum(nan_n), 0) AS BIGINT) FROM f
UNION ALL SELECT 'action', count(*) FILTER (WHERE action_n > 0), CAST(coalesce(sum(action_n), 0) AS BIGINT) FROM f
UNION ALL SELECT 'discount', count(*) FILTER (WHERE discount_n > 0), CAST(coalesce(sum(discount_n), 0) AS BIGINT) FROM f
