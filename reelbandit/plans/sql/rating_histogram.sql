WITH r AS (SELECT rating FROM ratings WHERE rating IS NOT NULL),
     s AS (SELECT min(rating) lo, max(rating) hi, avg(rating) mean, stddev_samp(rating) sd FROM r),
     b AS (SELECT range AS bin FROM range(10)),
     c AS (SELECT least(CAST(floor((r.rating - s.lo) / ((s.hi - s.lo) / 10.0)) AS BIGINT), 9) AS bin, count(*) n
           FROM r, s GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, s.lo + b.bin * (s.hi - s.lo) / 10.0 AS lo, s.lo + (b.bin + 1) * (s.hi - s.lo) / 10.0 AS hi,
       coalesce(c.n, 0) AS n, s.mean, s.sd AS stddev
FROM b CROSS JOIN s LEFT JOIN c ON c.bin = b.bin
