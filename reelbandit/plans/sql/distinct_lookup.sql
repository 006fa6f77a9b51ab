WITH g AS (SELECT list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '')[1] AS value FROM movies)
SELECT value, CAST(row_number() OVER (ORDER BY value COLLATE "C") - 1 AS INTEGER) AS idx FROM (SELECT DISTINCT value FROM g WHERE value IS NOT NULL)
