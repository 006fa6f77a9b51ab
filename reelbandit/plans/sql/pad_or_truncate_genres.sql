WITH g AS (SELECT movie_id, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '') AS gs FROM movies)
SELECT movie_id, (gs || list_transform(range(10), lambda i: 'UNK'))[1:10] AS padded FROM g
