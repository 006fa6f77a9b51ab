WITH d AS (SELECT batch_id, logged_ts, step_type, observation, chosen_arm_features, action, next_step_type, reward, discount FROM trajectory_log
           WHERE len(step_type) = len(observation) AND len(observation) = len(chosen_arm_features) AND len(chosen_arm_features) = len(action)
             AND len(action) = len(next_step_type) AND len(next_step_type) = len(reward) AND len(reward) = len(discount)
             AND NOT list_bool_or(list_transform(observation, lambda o: o.observation_batch IS NULL OR len(o.observation_batch) <> 6))
             AND NOT list_bool_or(list_transform(chosen_arm_features, lambda o: o.chosen_arm_features_batch IS NULL OR len(o.chosen_arm_features_batch) <> 4))
             AND NOT list_bool_or(list_transform(reward, lambda r: r IS NULL OR isnan(r)))
             AND NOT list_bool_or(list_transform(action, lambda a: a IS NULL OR a < 0 OR a > 19))
             AND NOT list_bool_or(list_transform(discount, lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 1))),
     dec AS (SELECT batch_id, CAST(i - 1 AS INTEGER) AS position, logged_ts, observation[i].observation_batch AS context,
               chosen_arm_features[i].chosen_arm_features_batch AS arm, action[i] AS action, reward[i] AS reward, discount[i] AS discount
             FROM (SELECT *, unnest(range(1, len(action) + 1)) AS i FROM d))
SELECT batch_id, position, logged_ts, context, arm, action, reward, discount FROM dec
