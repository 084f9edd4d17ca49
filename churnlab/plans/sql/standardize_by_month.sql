WITH clean AS (SELECT numero_de_cliente, foto_mes, CASE WHEN isnan(mpayroll) THEN NULL ELSE mpayroll END AS mpayroll, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY mpayroll ASC NULLS FIRST, mcuentas_saldo ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1),
m AS (SELECT *, avg(mpayroll) OVER p AS am, stddev_samp(mpayroll) OVER p AS sm,
             avg(mcuentas_saldo) OVER p AS ab, stddev_samp(mcuentas_saldo) OVER p AS sb
      FROM panel WINDOW p AS (PARTITION BY foto_mes))
SELECT numero_de_cliente, foto_mes,
  CASE WHEN sm > 0 THEN (mpayroll - am) / sm END AS mpayroll_z,
  CASE WHEN sb > 0 THEN (mcuentas_saldo - ab) / sb END AS mcuentas_saldo_z,
  CASE WHEN mpayroll >= 0 THEN ln(1 + mpayroll) END AS mpayroll_log1p
FROM m
