WITH k AS (SELECT foto_mes, numero_de_cliente, count(*) AS n FROM snapshots GROUP BY ALL),
a AS (
  SELECT foto_mes, sum(n)::BIGINT AS rows, count(*) AS distinct_keys, sum(n - 1)::BIGINT AS duplicate_rows
  FROM k GROUP BY foto_mes),
d AS (SELECT foto_mes, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM snapshots) GROUP BY foto_mes)
SELECT foto_mes, rows, distinct_keys, duplicate_rows,
  rows - distinct_rows AS repeated_rows, distinct_rows - distinct_keys AS extra_versions
FROM a JOIN d USING (foto_mes)
