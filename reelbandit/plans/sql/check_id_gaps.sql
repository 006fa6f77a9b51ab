SELECT range AS missing_id FROM range(1, (SELECT count(*) FROM movies) + 1) WHERE range NOT IN (SELECT movie_id FROM movies)
