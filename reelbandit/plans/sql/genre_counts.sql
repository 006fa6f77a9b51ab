WITH g AS (SELECT DISTINCT movie_id, unnest(list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '')) AS genre FROM movies),
     c AS (SELECT genre, count(*) AS n FROM g GROUP BY genre)
SELECT genre, n, CASE WHEN genre = '(no genres listed)' THEN NULL
  ELSE n::DOUBLE / (SELECT sum(n) FROM c WHERE genre <> '(no genres listed)') END AS share FROM c
