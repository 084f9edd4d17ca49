WITH clean AS (SELECT numero_de_cliente, foto_mes, CASE WHEN isnan(mrentabilidad) THEN NULL ELSE mrentabilidad END AS mrentabilidad, CASE WHEN isnan(mcomisiones) THEN NULL ELSE mcomisiones END AS mcomisiones, CASE WHEN isnan(mcaja_ahorro) THEN NULL ELSE mcaja_ahorro END AS mcaja_ahorro, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo, CASE WHEN isnan(mpayroll) THEN NULL ELSE mpayroll END AS mpayroll, CASE WHEN isnan(mprestamos_personales) THEN NULL ELSE mprestamos_personales END AS mprestamos_personales, CASE WHEN isnan(Visa_msaldototal) THEN NULL ELSE Visa_msaldototal END AS Visa_msaldototal, CASE WHEN isnan(Master_msaldototal) THEN NULL ELSE Master_msaldototal END AS Master_msaldototal FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY mrentabilidad ASC NULLS FIRST, mcomisiones ASC NULLS FIRST, mcaja_ahorro ASC NULLS FIRST, mcuentas_saldo ASC NULLS FIRST, mpayroll ASC NULLS FIRST, mprestamos_personales ASC NULLS FIRST, Visa_msaldototal ASC NULLS FIRST, Master_msaldototal ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1),
t AS (SELECT foto_mes, CASE WHEN row_number() OVER (ORDER BY foto_mes) = 1 THEN 1.0 ELSE 1 + ipc_nucleo / 100 END AS t FROM price_index),
f AS (SELECT foto_mes, product(t) OVER (ORDER BY foto_mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM t)
SELECT numero_de_cliente, foto_mes, mrentabilidad / f AS mrentabilidad, mcomisiones / f AS mcomisiones, mcaja_ahorro / f AS mcaja_ahorro, mcuentas_saldo / f AS mcuentas_saldo, mpayroll / f AS mpayroll, mprestamos_personales / f AS mprestamos_personales, Visa_msaldototal / f AS Visa_msaldototal, Master_msaldototal / f AS Master_msaldototal
FROM panel JOIN f USING (foto_mes)
