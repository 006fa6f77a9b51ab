SELECT 'gender' AS attribute, gender AS value, count(*) AS n FROM viewers GROUP BY gender
UNION ALL SELECT 'age', CAST(age AS VARCHAR), count(*) FROM viewers GROUP BY age
UNION ALL SELECT 'occupation', CAST(occupation AS VARCHAR), count(*) FROM viewers GROUP BY occupation
