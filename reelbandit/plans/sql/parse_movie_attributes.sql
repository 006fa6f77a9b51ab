SELECT movie_id, trim(title) AS title,
  coalesce(TRY_CAST(regexp_extract(title, '\((\d{4})\)', 1) AS INTEGER), 0) AS year,
  coalesce(list_filter(list_transform(string_split(genres, '|'), lambda g: trim(g)), lambda g: g <> ''), []) AS genres
FROM movies
