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
             UNION ALL SELECT unnest(['movie_id', 'genre', 'year', 'title_token', 'gender', 'age', 'occupation', 'zip_code']), 'UNK', 0, 0)
SELECT feature, token, idx, CAST(n AS BIGINT) AS n FROM voc
