WITH clean AS (SELECT numero_de_cliente, foto_mes, ctrx_quarter, CASE WHEN isnan(mpayroll) THEN NULL ELSE mpayroll END AS mpayroll, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY ctrx_quarter ASC NULLS FIRST, mpayroll ASC NULLS FIRST, mcuentas_saldo ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1)
SELECT numero_de_cliente, foto_mes, ctrx_quarter / nullif(lag(ctrx_quarter, 1) OVER w, 0) AS ctrx_quarter_ratio1, ctrx_quarter / nullif(lag(ctrx_quarter, 2) OVER w, 0) AS ctrx_quarter_ratio2, ctrx_quarter / nullif(lag(ctrx_quarter, 3) OVER w, 0) AS ctrx_quarter_ratio3, ctrx_quarter / nullif(lag(ctrx_quarter, 6) OVER w, 0) AS ctrx_quarter_ratio6, ctrx_quarter / nullif(lag(ctrx_quarter, 12) OVER w, 0) AS ctrx_quarter_ratio12, mpayroll / nullif(lag(mpayroll, 1) OVER w, 0) AS mpayroll_ratio1, mpayroll / nullif(lag(mpayroll, 2) OVER w, 0) AS mpayroll_ratio2, mpayroll / nullif(lag(mpayroll, 3) OVER w, 0) AS mpayroll_ratio3, mpayroll / nullif(lag(mpayroll, 6) OVER w, 0) AS mpayroll_ratio6, mpayroll / nullif(lag(mpayroll, 12) OVER w, 0) AS mpayroll_ratio12, mcuentas_saldo / nullif(lag(mcuentas_saldo, 1) OVER w, 0) AS mcuentas_saldo_ratio1, mcuentas_saldo / nullif(lag(mcuentas_saldo, 2) OVER w, 0) AS mcuentas_saldo_ratio2, mcuentas_saldo / nullif(lag(mcuentas_saldo, 3) OVER w, 0) AS mcuentas_saldo_ratio3, mcuentas_saldo / nullif(lag(mcuentas_saldo, 6) OVER w, 0) AS mcuentas_saldo_ratio6, mcuentas_saldo / nullif(lag(mcuentas_saldo, 12) OVER w, 0) AS mcuentas_saldo_ratio12 FROM panel WINDOW w AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
