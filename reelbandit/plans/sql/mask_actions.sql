WITH d AS (SELECT request_id, list_filter(candidates, lambda m, i: list_position(candidates, m) = i) AS dc FROM slate_log)
SELECT request_id, list_filter(dc, lambda m: m % 10 <> 7)[1:least(greatest(len(dc), 1), 20)] AS eligible FROM d
