WITH d AS (SELECT request_id, list_distinct_ordered AS x FROM (
  SELECT request_id, list_filter(slate, lambda m, i: list_position(slate, m) = i) AS list_distinct_ordered FROM slate_log))
SELECT request_id, (x[1:5] || list_transform(range(5), lambda i: -1))[1:5] AS deduped FROM d
