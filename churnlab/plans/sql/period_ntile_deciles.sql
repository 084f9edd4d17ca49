WITH clean AS (SELECT numero_de_cliente, foto_mes, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo, CASE WHEN isnan(mpayroll) THEN NULL ELSE mpayroll END AS mpayroll FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY mcuentas_saldo ASC NULLS FIRST, mpayroll ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1)
SELECT numero_de_cliente, foto_mes,
  ntile(10) OVER (PARTITION BY foto_mes ORDER BY mcuentas_saldo ASC NULLS LAST, numero_de_cliente)::INT AS mcuentas_saldo_decile,
  ntile(10) OVER (PARTITION BY foto_mes ORDER BY mpayroll ASC NULLS LAST, numero_de_cliente)::INT AS mpayroll_decile
FROM panel
