WITH t AS (SELECT movie_id, list_filter(regexp_split_to_array(regexp_replace(lower(title), '[^\p{L}\p{Nd}_\s\p{Z}]', '', 'g'), '[\s\p{Z}]+'), lambda x: x <> '') AS tt,
                  list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '') AS gg FROM movies),
     e AS (SELECT movie_id, 't' AS kind, unnest(tt) AS w FROM t UNION ALL SELECT movie_id, 'g', unnest(gg) FROM t),
     ev AS (SELECT movie_id, kind, list_transform(range(4), lambda i: (CAST(('0x' || substr(md5('0:' || w || ':' || i), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0 - 0.5) AS v FROM e),
     pooled AS (SELECT movie_id,
       [sum(v[1]) FILTER (WHERE kind = 't'), sum(v[2]) FILTER (WHERE kind = 't'), sum(v[3]) FILTER (WHERE kind = 't'), sum(v[4]) FILTER (WHERE kind = 't')] AS tv,
       [avg(v[1]) FILTER (WHERE kind = 'g'), avg(v[2]) FILTER (WHERE kind = 'g'), avg(v[3]) FILTER (WHERE kind = 'g'), avg(v[4]) FILTER (WHERE kind = 'g')] AS gv
       FROM ev GROUP BY movie_id)
SELECT t.movie_id, list_transform(coalesce(p.tv, [NULL, NULL, NULL, NULL]), lambda x: coalesce(x, 0.0)) AS title_vec,
       list_transform(coalesce(p.gv, [NULL, NULL, NULL, NULL]), lambda x: coalesce(x, 0.0)) AS genre_vec
FROM t LEFT JOIN pooled p USING (movie_id)
