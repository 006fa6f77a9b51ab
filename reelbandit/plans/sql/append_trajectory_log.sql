WITH t AS (SELECT DISTINCT message_id, publish_ts, data FROM prediction_events),
     t2 AS (SELECT message_id, publish_ts, TRY(decode(from_base64(data))) AS txt FROM t),
     j AS (SELECT message_id, publish_ts, regexp_replace(txt, '\bNaN\b', '"NaN"', 'g') AS js FROM t2 WHERE txt IS NOT NULL),
     p AS (SELECT message_id, publish_ts, from_json(js, '{"observations":[{"observation":[["VARCHAR"]]}],"predicted_actions":[{"predicted_action":["BIGINT"]}]}') AS m
           FROM j WHERE json_valid(js)),
     q AS (SELECT message_id, publish_ts, m.observations AS o, m.predicted_actions AS a FROM p
           WHERE m.observations IS NOT NULL OR m.predicted_actions IS NOT NULL),
     dec AS (SELECT message_id, publish_ts, CAST(i - 1 AS INTEGER) AS position,
       list_transform(o[i].observation[1], lambda v: CAST(v AS DOUBLE)) AS observation, a[i].predicted_action[1] AS action
       FROM (SELECT *, unnest(range(1, least(coalesce(len(o), 0), coalesce(len(a), 0)) + 1)) AS i FROM q)),
     fb AS (SELECT DISTINCT feedback_id, message_id, position, reward, feedback_ts FROM feedback),
     m AS (SELECT d.*, f.feedback_id, f.reward, f.feedback_ts FROM dec d JOIN fb f ON f.message_id = d.message_id AND f.position = d.position
           AND f.reward IS NOT NULL AND f.feedback_ts >= d.publish_ts AND f.feedback_ts <= d.publish_ts + INTERVAL 24 HOUR
           QUALIFY row_number() OVER (PARTITION BY d.message_id, d.position ORDER BY f.feedback_ts DESC, f.feedback_id DESC) = 1)
SELECT message_id, position, [CAST(0 AS BIGINT)] AS step_type, [{'observation_batch': observation}] AS observation, [action] AS action,
       CAST([] AS DOUBLE[]) AS policy_info, [CAST(2 AS BIGINT)] AS next_step_type, [reward] AS reward, [CAST(0 AS DOUBLE)] AS discount FROM m
