WITH clean AS (SELECT numero_de_cliente, foto_mes, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY mcuentas_saldo ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1),
m AS (SELECT *, avg(mcuentas_saldo) OVER (PARTITION BY numero_de_cliente) AS entity_mean FROM panel)
SELECT numero_de_cliente, foto_mes, mcuentas_saldo, entity_mean,
  coalesce(mcuentas_saldo > entity_mean, false) AS above
FROM m
