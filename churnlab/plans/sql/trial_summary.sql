WITH t AS (SELECT DISTINCT * FROM trials)
SELECT cp, maxdepth, minsplit, minbucket, avg(ganancia_test) AS mean_gain, stddev_samp(ganancia_test) AS sd_gain,
  count(ganancia_test) AS n, count(DISTINCT semilla) FILTER (WHERE ganancia_test IS NOT NULL) AS n_seeds
FROM t GROUP BY ALL
