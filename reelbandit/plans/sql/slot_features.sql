WITH m AS (SELECT movie_id, coalesce(TRY_CAST(regexp_extract(title, '\((\d{4})\)', 1) AS INTEGER), 0) AS year,
                  coalesce(list_filter(list_transform(string_split(genres, '|'), lambda g: trim(g)), lambda g: g <> ''), []) AS genres FROM movies),
     s AS (SELECT request_id, unnest(range(len(slate))) AS slot, unnest(slate) AS movie_id FROM slate_log)
SELECT s.request_id, CAST(s.slot AS INTEGER) AS slot, s.movie_id, coalesce(m.year, 0) AS year,
       coalesce(m.genres, CAST([] AS VARCHAR[])) AS genres FROM s LEFT JOIN m USING (movie_id)
