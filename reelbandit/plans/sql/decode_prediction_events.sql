WITH t AS (SELECT message_id, publish_ts, TRY(decode(from_base64(data))) AS txt FROM prediction_events),
     j AS (SELECT message_id, publish_ts, regexp_replace(txt, '\bNaN\b', '"NaN"', 'g') AS js FROM t WHERE txt IS NOT NULL),
     p AS (SELECT message_id, publish_ts, from_json(js, '{"observations":[{"observation":[["VARCHAR"]]}],"predicted_actions":[{"predicted_action":["BIGINT"]}]}') AS m
           FROM j WHERE json_valid(js)),
     q AS (SELECT message_id, publish_ts, m.observations AS o, m.predicted_actions AS a FROM p
           WHERE m.observations IS NOT NULL OR m.predicted_actions IS NOT NULL)
SELECT message_id, publish_ts, CAST(i - 1 AS INTEGER) AS position,
       list_transform(o[i].observation[1], lambda v: CAST(v AS DOUBLE)) AS observation, a[i].predicted_action[1] AS action
FROM (SELECT *, unnest(range(1, least(coalesce(len(o), 0), coalesce(len(a), 0)) + 1)) AS i FROM q)
