WITH clean AS (SELECT numero_de_cliente, foto_mes, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo, CASE WHEN isnan(mrentabilidad) THEN NULL ELSE mrentabilidad END AS mrentabilidad FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY mcuentas_saldo ASC NULLS FIRST, mrentabilidad ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1)
SELECT numero_de_cliente, foto_mes, CASE WHEN mcuentas_saldo IS NULL THEN NULL WHEN mcuentas_saldo = 0 THEN 0.0 ELSE sign(mcuentas_saldo) *
  CASE WHEN count(*) OVER (PARTITION BY foto_mes, sign(mcuentas_saldo)) > 1
       THEN (rank() OVER (PARTITION BY foto_mes, sign(mcuentas_saldo) ORDER BY abs(mcuentas_saldo)) - 1) / (count(*) OVER (PARTITION BY foto_mes, sign(mcuentas_saldo)) - 1)
       ELSE 0.0 END + 0.0 END AS mcuentas_saldo_srank, CASE WHEN mrentabilidad IS NULL THEN NULL WHEN mrentabilidad = 0 THEN 0.0 ELSE sign(mrentabilidad) *
  CASE WHEN count(*) OVER (PARTITION BY foto_mes, sign(mrentabilidad)) > 1
       THEN (rank() OVER (PARTITION BY foto_mes, sign(mrentabilidad) ORDER BY abs(mrentabilidad)) - 1) / (count(*) OVER (PARTITION BY foto_mes, sign(mrentabilidad)) - 1)
       ELSE 0.0 END + 0.0 END AS mrentabilidad_srank FROM panel
