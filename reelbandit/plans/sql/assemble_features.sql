WITH p AS (
  SELECT DISTINCT 'movie_id' AS feature, movie_id AS c, CAST(movie_id AS VARCHAR) AS token FROM movies
  UNION ALL SELECT DISTINCT 'genre', movie_id, unnest(list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '')) FROM movies
  UNION ALL SELECT DISTINCT 'year', movie_id, CAST(coalesce(TRY_CAST(regexp_extract(title, '\((\d{4})\)', 1) AS INTEGER), 0) AS VARCHAR) FROM movies
  UNION ALL SELECT DISTINCT 'title_token', movie_id, unnest(list_filter(regexp_split_to_array(regexp_replace(lower(title), '[^\p{L}\p{Nd}_\s\p{Z}]', '', 'g'), '[\s\p{Z}]+'), lambda x: x <> '')) FROM movies
  UNION ALL SELECT DISTINCT 'gender', user_id, regexp_replace(gender, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') FROM viewers
  UNION ALL SELECT DISTINCT 'age', user_id, CAST(age AS VARCHAR) FROM viewers
  UNION ALL SELECT DISTINCT 'occupation', user_id, CAST(occupation AS VARCHAR) FROM viewers
  UNION ALL SELECT DISTINCT 'zip_code', user_id, regexp_replace(zip_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') FROM viewers),
     cnt AS (SELECT feature, token, count(DISTINCT c) AS n FROM p WHERE token IS NOT NULL AND token <> '' AND token <> 'UNK' GROUP BY 1, 2),
     voc AS (SELECT feature, token, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, token) AS INTEGER) AS idx, n FROM cnt
             UNION ALL SELECT unnest(['movie_id', 'genre', 'year', 'title_token', 'gender', 'age', 'occupation', 'zip_code']), 'UNK', 0, 0),
     t AS (SELECT movie_id, list_filter(regexp_split_to_array(regexp_replace(lower(title), '[^\p{L}\p{Nd}_\s\p{Z}]', '', 'g'), '[\s\p{Z}]+'), lambda x: x <> '') AS tt,
                  list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '') AS gg FROM movies),
     e AS (SELECT movie_id, 't' AS kind, unnest(tt) AS w FROM t UNION ALL SELECT movie_id, 'g', unnest(gg) FROM t),
     ev AS (SELECT movie_id, kind, list_transform(range(4), lambda i: (CAST(('0x' || substr(md5('0:' || w || ':' || i), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0 - 0.5) AS v FROM e),
     pooled AS (SELECT movie_id,
       [sum(v[1]) FILTER (WHERE kind = 't'), sum(v[2]) FILTER (WHERE kind = 't'), sum(v[3]) FILTER (WHERE kind = 't'), sum(v[4]) FILTER (WHERE kind = 't')] AS tv,
       [avg(v[1]) FILTER (WHERE kind = 'g'), avg(v[2]) FILTER (WHERE kind = 'g'), avg(v[3]) FILTER (WHERE kind = 'g'), avg(v[4]) FILTER (WHERE kind = 'g')] AS gv
       FROM ev GROUP BY movie_id),
     sz AS (SELECT feature, count(*) AS n FROM voc GROUP BY feature),
     vv AS (SELECT v.user_id,
              coalesce((SELECT idx FROM voc WHERE feature = 'gender' AND token = regexp_replace(v.gender, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 0) AS gi,
              coalesce((SELECT idx FROM voc WHERE feature = 'age' AND token = CAST(v.age AS VARCHAR)), 0) AS ai,
              coalesce((SELECT idx FROM voc WHERE feature = 'occupation' AND token = CAST(v.occupation AS VARCHAR)), 0) AS oi
            FROM viewers v),
     ctx AS (SELECT user_id,
              list_transform(range((SELECT n FROM sz WHERE feature = 'gender')), lambda i: CASE WHEN i = gi THEN 1.0 ELSE 0.0 END)
              || list_transform(range((SELECT n FROM sz WHERE feature = 'age')), lambda i: CASE WHEN i = ai THEN 1.0 ELSE 0.0 END)
              || list_transform(range((SELECT n FROM sz WHERE feature = 'occupation')), lambda i: CASE WHEN i = oi THEN 1.0 ELSE 0.0 END) AS c
             FROM vv),
     arm AS (SELECT m.movie_id, [coalesce(TRY_CAST(regexp_extract(m.title, '\((\d{4})\)', 1) AS INTEGER), 0) / 2020.0]
                || list_transform(coalesce(p.tv, [NULL, NULL, NULL, NULL]), lambda x: coalesce(x, 0.0))
                || list_transform(coalesce(p.gv, [NULL, NULL, NULL, NULL]), lambda x: coalesce(x, 0.0)) AS a
             FROM movies m LEFT JOIN pooled p USING (movie_id)),
     hi AS (SELECT max(ts)::DOUBLE AS hi FROM ratings),
     bk AS (SELECT r.user_id, r.movie_id, r.ts,
              (SELECT count(*) FROM range(1000) t WHERE 0.0 + t.range * (hi.hi - 0.0) / 999.0 <= r.ts) AS bucket FROM ratings r, hi)
SELECT bk.user_id, bk.movie_id, bk.ts, ctx.c || [bk.bucket / 1000.0] AS context, arm.a AS arm
FROM bk JOIN arm USING (movie_id) JOIN ctx USING (user_id)
