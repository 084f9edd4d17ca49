WITH clean AS (SELECT numero_de_cliente, foto_mes, CASE WHEN isnan(Visa_msaldototal) THEN NULL ELSE Visa_msaldototal END AS Visa_msaldototal, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo, Visa_status FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY Visa_msaldototal ASC NULLS FIRST, mcuentas_saldo ASC NULLS FIRST, Visa_status ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1),
tr AS (SELECT * FROM panel WHERE foto_mes BETWEEN 201901 AND 202107 AND foto_mes <> 202006),
st AS (SELECT (SELECT avg(Visa_msaldototal) FROM tr) AS mv, (SELECT quantile_cont(mcuentas_saldo, 0.5) FROM tr) AS md,
  (SELECT arg_min(Visa_status, (-n, Visa_status)) FROM (SELECT Visa_status, count(*) AS n FROM tr WHERE Visa_status IS NOT NULL GROUP BY 1)) AS mo)
SELECT numero_de_cliente, foto_mes, coalesce(Visa_msaldototal, mv) AS Visa_msaldototal,
  coalesce(mcuentas_saldo, md) AS mcuentas_saldo, coalesce(Visa_status, mo)::INT AS Visa_status
FROM panel, st
