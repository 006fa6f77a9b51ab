SELECT movie_id,
  CASE WHEN imdb_id IS NULL THEN NULL WHEN length(trim(imdb_id)) >= 7 THEN trim(imdb_id) ELSE lpad(trim(imdb_id), 7, '0') END AS imdb_id,
  CAST(tmdb_id AS VARCHAR) AS tmdb_text
FROM movie_links
