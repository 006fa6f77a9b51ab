WITH g AS (SELECT movie_id, list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '') AS gs FROM movies)
SELECT movie_id, list_filter(['Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama',
  'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western'],
  lambda l: list_contains(gs, l)) AS labels FROM g
