WITH s AS (SELECT *, least(len(step_type), len(observation), len(chosen_arm_features), len(action), len(next_step_type), len(reward), len(discount)) AS m FROM trajectory_log)
SELECT batch_id, CAST(i - 1 AS INTEGER) AS position,
       observation[i].observation_batch || [1.0] || chosen_arm_features[i].chosen_arm_features_batch AS x
FROM (SELECT *, unnest(range(1, m + 1)) AS i FROM s)
