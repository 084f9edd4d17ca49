WITH clean AS (SELECT numero_de_cliente, foto_mes, ctrx_quarter, CASE WHEN isnan(mpayroll) THEN NULL ELSE mpayroll END AS mpayroll, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY ctrx_quarter ASC NULLS FIRST, mpayroll ASC NULLS FIRST, mcuentas_saldo ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1)
SELECT numero_de_cliente, foto_mes, CASE WHEN isfinite(ctrx_quarter / nullif(pow(lag(ctrx_quarter, 2) OVER w, 2), 0)) THEN ctrx_quarter / nullif(pow(lag(ctrx_quarter, 2) OVER w, 2), 0) END AS ctrx_quarter_pratio2, CASE WHEN isfinite(ctrx_quarter / nullif(pow(lag(ctrx_quarter, 3) OVER w, 3), 0)) THEN ctrx_quarter / nullif(pow(lag(ctrx_quarter, 3) OVER w, 3), 0) END AS ctrx_quarter_pratio3, CASE WHEN isfinite(ctrx_quarter / nullif(pow(lag(ctrx_quarter, 6) OVER w, 3), 0)) THEN ctrx_quarter / nullif(pow(lag(ctrx_quarter, 6) OVER w, 3), 0) END AS ctrx_quarter_pratio6, CASE WHEN isfinite(mpayroll / nullif(pow(lag(mpayroll, 2) OVER w, 2), 0)) THEN mpayroll / nullif(pow(lag(mpayroll, 2) OVER w, 2), 0) END AS mpayroll_pratio2, CASE WHEN isfinite(mpayroll / nullif(pow(lag(mpayroll, 3) OVER w, 3), 0)) THEN mpayroll / nullif(pow(lag(mpayroll, 3) OVER w, 3), 0) END AS mpayroll_pratio3, CASE WHEN isfinite(mpayroll / nullif(pow(lag(mpayroll, 6) OVER w, 3), 0)) THEN mpayroll / nullif(pow(lag(mpayroll, 6) OVER w, 3), 0) END AS mpayroll_pratio6, CASE WHEN isfinite(mcuentas_saldo / nullif(pow(lag(mcuentas_saldo, 2) OVER w, 2), 0)) THEN mcuentas_saldo / nullif(pow(lag(mcuentas_saldo, 2) OVER w, 2), 0) END AS mcuentas_saldo_pratio2, CASE WHEN isfinite(mcuentas_saldo / nullif(pow(lag(mcuentas_saldo, 3) OVER w, 3), 0)) THEN mcuentas_saldo / nullif(pow(lag(mcuentas_saldo, 3) OVER w, 3), 0) END AS mcuentas_saldo_pratio3, CASE WHEN isfinite(mcuentas_saldo / nullif(pow(lag(mcuentas_saldo, 6) OVER w, 3), 0)) THEN mcuentas_saldo / nullif(pow(lag(mcuentas_saldo, 6) OVER w, 3), 0) END AS mcuentas_saldo_pratio6 FROM panel WINDOW w AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
