WITH s AS (SELECT *, least(len(step_type), len(observation), len(chosen_arm_features), len(action), len(next_step_type), len(reward), len(discount)) AS m FROM trajectory_log)
SELECT batch_id, CAST(i - 1 AS INTEGER) AS position, step_type[i] AS step_type, observation[i].observation_batch AS context,
       chosen_arm_features[i].chosen_arm_features_batch AS arm, action[i] AS action, next_step_type[i] AS next_step_type,
       reward[i] AS reward, discount[i] AS discount
FROM (SELECT *, unnest(range(1, m + 1)) AS i FROM s)
