WITH lab AS (SELECT subject AS e, min(object) AS label FROM kg_triples WHERE predicate = 'label' AND object_lang = 'en' GROUP BY subject),
     ext AS (SELECT movie_id, 'tt' || CASE WHEN length(trim(imdb_id)) >= 7 THEN trim(imdb_id) ELSE lpad(trim(imdb_id), 7, '0') END AS ob
             FROM movie_links WHERE imdb_id IS NOT NULL),
     linked AS (SELECT DISTINCT ext.movie_id, k.subject AS e FROM kg_triples k JOIN ext ON k.predicate = 'P345' AND k.object = ext.ob),
     fc AS (WITH RECURSIVE c(cls) AS (SELECT e FROM lab WHERE label = 'film'
              UNION SELECT k.subject FROM kg_triples k JOIN c ON k.predicate = 'P279' AND k.object = c.cls) SELECT cls FROM c),
     films AS (SELECT DISTINCT l.movie_id, l.e FROM linked l WHERE EXISTS (
                 SELECT 1 FROM kg_triples k WHERE k.predicate = 'P31' AND k.subject = l.e AND k.object IN (SELECT cls FROM fc))),
     humans AS (SELECT DISTINCT k.subject AS ob FROM kg_triples k WHERE k.predicate = 'P31' AND k.object IN (SELECT e FROM lab WHERE label = 'human')),
     rows AS (SELECT DISTINCT f.movie_id, CASE k.predicate WHEN 'P136' THEN 'genre' WHEN 'P921' THEN 'topic' ELSE 'cast' END AS kind, k.object AS ob
              FROM films f JOIN kg_triples k ON k.subject = f.e AND k.predicate IN ('P136', 'P921', 'P161')
              WHERE k.predicate <> 'P161' OR k.object IN (SELECT ob FROM humans)),
     lrows AS (SELECT r.movie_id, r.kind, r.ob, lab.label FROM rows r JOIN lab ON lab.e = r.ob),
     side AS (SELECT movie_id, kind, list(label ORDER BY label, ob) AS labels FROM lrows GROUP BY movie_id, kind),
     scored AS (SELECT movie_id, lower(trim(tag)) AS tag, max(relevance) AS relevance FROM tag_relevance JOIN tags USING (tag_id) GROUP BY ALL),
     tagged AS (SELECT movie_id, list(tag ORDER BY relevance DESC, tag) AS tags, list(relevance ORDER BY relevance DESC, tag) AS relevances FROM scored GROUP BY movie_id)
SELECT m.movie_id, coalesce(TRY_CAST(regexp_extract(title, '\((\d{4})\)', 1) AS INTEGER), 0) AS year,
       coalesce(list_filter(list_transform(string_split(genres, '|'), lambda g: trim(g)), lambda g: g <> ''), []) AS genres,
       coalesce(g.labels, []) AS kg_genres, coalesce(t.labels, []) AS topics, coalesce(c.labels, []) AS cast_names,
       coalesce(tags, []) AS tags, coalesce(relevances, []) AS relevances
FROM movies m LEFT JOIN side g ON g.movie_id = m.movie_id AND g.kind = 'genre' LEFT JOIN side t ON t.movie_id = m.movie_id AND t.kind = 'topic'
     LEFT JOIN side c ON c.movie_id = m.movie_id AND c.kind = 'cast' LEFT JOIN tagged ON tagged.movie_id = m.movie_id
