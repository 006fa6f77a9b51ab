SELECT movie_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank FROM ratings GROUP BY movie_id
