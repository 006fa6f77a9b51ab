WITH s AS (SELECT request_id, slate, slate_scores FROM slate_log),
     sl AS (SELECT request_id, i, slate[i] AS m, CASE WHEN slate_scores[i] IS NULL THEN 1 ELSE 0 END AS nl, slate_scores[i] AS sc
            FROM (SELECT *, unnest(range(1, len(slate) + 1)) AS i FROM s)),
     tr AS (SELECT request_id, m, row_number() OVER (PARTITION BY request_id ORDER BY nl, sc DESC, i) AS j FROM sl),
     code AS (SELECT request_id, m, chr(CAST(64 + row_number() OVER (PARTITION BY request_id ORDER BY m) AS INTEGER)) AS ch
              FROM (SELECT DISTINCT request_id, m FROM sl)),
     a AS (SELECT sl.request_id, string_agg(c.ch, '' ORDER BY sl.i) AS a FROM sl JOIN code c USING (request_id, m) GROUP BY 1),
     b AS (SELECT tr.request_id, string_agg(c.ch, '' ORDER BY tr.j) AS b, count(*) AS tl FROM tr JOIN code c USING (request_id, m) GROUP BY 1)
SELECT s.request_id, CAST(levenshtein(coalesce(a.a, ''), coalesce(b.b, '')) AS INTEGER) AS distance,
       CASE WHEN coalesce(b.tl, 0) = 0 THEN 0.0 ELSE levenshtein(coalesce(a.a, ''), coalesce(b.b, '')) / b.tl END AS ratio
FROM s LEFT JOIN a USING (request_id) LEFT JOIN b USING (request_id)
