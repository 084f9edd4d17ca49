WITH t AS (SELECT DISTINCT * FROM trials),
s AS (SELECT cp, maxdepth, minsplit, minbucket, avg(ganancia_test) AS mean_gain FROM t GROUP BY ALL)
SELECT row_number() OVER (ORDER BY mean_gain DESC, maxdepth, minsplit, minbucket, cp)::INT AS position, *
FROM s WHERE mean_gain IS NOT NULL ORDER BY position LIMIT 10
