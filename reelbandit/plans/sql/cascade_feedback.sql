SELECT request_id, CAST(i - 1 AS INTEGER) AS slot, slate[i] AS movie_id,
  CASE WHEN chosen_index >= len(slate) THEN -1.0 WHEN i - 1 < chosen_index THEN -1.0
       WHEN i - 1 = chosen_index THEN chosen_value ELSE 0.0 END AS feedback
FROM (SELECT *, unnest(range(1, len(slate) + 1)) AS i FROM slate_log)
