WITH t AS (SELECT tag_id FROM tags WHERE lower(trim(tag)) = lower(trim('twist ending'))),
     r AS (SELECT movie_id, max(relevance) AS rel FROM tag_relevance WHERE tag_id IN (SELECT tag_id FROM t) GROUP BY movie_id)
SELECT m.movie_id, coalesce(r.rel, 0.0) AS tag_relevance FROM movies m LEFT JOIN r USING (movie_id)
