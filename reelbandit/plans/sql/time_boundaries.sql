WITH b AS (SELECT max(ts)::DOUBLE AS hi FROM ratings)
SELECT list_transform(range(1000), lambda i: 0.0 + i * (hi - 0.0) / 999.0) AS boundaries FROM b
