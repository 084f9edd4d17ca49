WITH clean AS (SELECT numero_de_cliente, foto_mes, ctrx_quarter, CASE WHEN isnan(mpayroll) THEN NULL ELSE mpayroll END AS mpayroll, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY ctrx_quarter ASC NULLS FIRST, mpayroll ASC NULLS FIRST, mcuentas_saldo ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1),
xp AS (SELECT *, row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes)::DOUBLE AS x FROM panel),
fr AS (SELECT numero_de_cliente, foto_mes, ctrx_quarter, mpayroll, mcuentas_saldo, CASE WHEN count(ctrx_quarter) OVER f >= 2 THEN regr_slope(ctrx_quarter, x) OVER f END AS ctrx_quarter_tend6, CASE WHEN count(ctrx_quarter) OVER f >= 2 THEN min(ctrx_quarter) OVER f END::DOUBLE AS ctrx_quarter_min6, CASE WHEN count(ctrx_quarter) OVER f >= 2 THEN max(ctrx_quarter) OVER f END::DOUBLE AS ctrx_quarter_max6, CASE WHEN count(ctrx_quarter) OVER f >= 2 THEN avg(ctrx_quarter) OVER f END AS ctrx_quarter_avg6, CASE WHEN count(mpayroll) OVER f >= 2 THEN regr_slope(mpayroll, x) OVER f END AS mpayroll_tend6, CASE WHEN count(mpayroll) OVER f >= 2 THEN min(mpayroll) OVER f END::DOUBLE AS mpayroll_min6, CASE WHEN count(mpayroll) OVER f >= 2 THEN max(mpayroll) OVER f END::DOUBLE AS mpayroll_max6, CASE WHEN count(mpayroll) OVER f >= 2 THEN avg(mpayroll) OVER f END AS mpayroll_avg6, CASE WHEN count(mcuentas_saldo) OVER f >= 2 THEN regr_slope(mcuentas_saldo, x) OVER f END AS mcuentas_saldo_tend6, CASE WHEN count(mcuentas_saldo) OVER f >= 2 THEN min(mcuentas_saldo) OVER f END::DOUBLE AS mcuentas_saldo_min6, CASE WHEN count(mcuentas_saldo) OVER f >= 2 THEN max(mcuentas_saldo) OVER f END::DOUBLE AS mcuentas_saldo_max6, CASE WHEN count(mcuentas_saldo) OVER f >= 2 THEN avg(mcuentas_saldo) OVER f END AS mcuentas_saldo_avg6 FROM xp
       WINDOW f AS (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
SELECT numero_de_cliente, foto_mes, ctrx_quarter_tend6, ctrx_quarter_min6, ctrx_quarter_max6, ctrx_quarter_avg6, CASE WHEN ctrx_quarter <> 0 AND ctrx_quarter_avg6 <> 0 THEN ctrx_quarter / ctrx_quarter_avg6 END AS ctrx_quarter_ratioavg6, CASE WHEN ctrx_quarter <> 0 AND ctrx_quarter_max6 <> 0 THEN ctrx_quarter / ctrx_quarter_max6 END AS ctrx_quarter_ratiomax6, mpayroll_tend6, mpayroll_min6, mpayroll_max6, mpayroll_avg6, CASE WHEN mpayroll <> 0 AND mpayroll_avg6 <> 0 THEN mpayroll / mpayroll_avg6 END AS mpayroll_ratioavg6, CASE WHEN mpayroll <> 0 AND mpayroll_max6 <> 0 THEN mpayroll / mpayroll_max6 END AS mpayroll_ratiomax6, mcuentas_saldo_tend6, mcuentas_saldo_min6, mcuentas_saldo_max6, mcuentas_saldo_avg6, CASE WHEN mcuentas_saldo <> 0 AND mcuentas_saldo_avg6 <> 0 THEN mcuentas_saldo / mcuentas_saldo_avg6 END AS mcuentas_saldo_ratioavg6, CASE WHEN mcuentas_saldo <> 0 AND mcuentas_saldo_max6 <> 0 THEN mcuentas_saldo / mcuentas_saldo_max6 END AS mcuentas_saldo_ratiomax6 FROM fr
