SELECT CAST((ts % 86400) // 3600 AS INTEGER) AS hour, rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2
