WITH t AS (SELECT movie_id, list_filter(regexp_split_to_array(regexp_replace(lower(title), '[^\p{L}\p{Nd}_\s\p{Z}]', '', 'g'), '[\s\p{Z}]+'), lambda x: x <> '') AS u FROM movies)
SELECT movie_id, u || list_transform(range(greatest(len(u) - 1, 0)), lambda i: u[i + 1] || ' ' || u[i + 2]) AS ngrams FROM t
