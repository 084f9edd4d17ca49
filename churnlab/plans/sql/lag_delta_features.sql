WITH clean AS (SELECT numero_de_cliente, foto_mes, ctrx_quarter, CASE WHEN isnan(mpayroll) THEN NULL ELSE mpayroll END AS mpayroll, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY ctrx_quarter ASC NULLS FIRST, mpayroll ASC NULLS FIRST, mcuentas_saldo ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1)
SELECT numero_de_cliente, foto_mes, lag(ctrx_quarter, 1) OVER w AS ctrx_quarter_lag1, ctrx_quarter - lag(ctrx_quarter, 1) OVER w AS ctrx_quarter_delta1, lag(ctrx_quarter, 2) OVER w AS ctrx_quarter_lag2, ctrx_quarter - lag(ctrx_quarter, 2) OVER w AS ctrx_quarter_delta2, lag(ctrx_quarter, 3) OVER w AS ctrx_quarter_lag3, ctrx_quarter - lag(ctrx_quarter, 3) OVER w AS ctrx_quarter_delta3, lag(ctrx_quarter, 6) OVER w AS ctrx_quarter_lag6, ctrx_quarter - lag(ctrx_quarter, 6) OVER w AS ctrx_quarter_delta6, lag(ctrx_quarter, 12) OVER w AS ctrx_quarter_lag12, ctrx_quarter - lag(ctrx_quarter, 12) OVER w AS ctrx_quarter_delta12, lag(mpayroll, 1) OVER w AS mpayroll_lag1, mpayroll - lag(mpayroll, 1) OVER w AS mpayroll_delta1, lag(mpayroll, 2) OVER w AS mpayroll_lag2, mpayroll - lag(mpayroll, 2) OVER w AS mpayroll_delta2, lag(mpayroll, 3) OVER w AS mpayroll_lag3, mpayroll - lag(mpayroll, 3) OVER w AS mpayroll_delta3, lag(mpayroll, 6) OVER w AS mpayroll_lag6, mpayroll - lag(mpayroll, 6) OVER w AS mpayroll_delta6, lag(mpayroll, 12) OVER w AS mpayroll_lag12, mpayroll - lag(mpayroll, 12) OVER w AS mpayroll_delta12, lag(mcuentas_saldo, 1) OVER w AS mcuentas_saldo_lag1, mcuentas_saldo - lag(mcuentas_saldo, 1) OVER w AS mcuentas_saldo_delta1, lag(mcuentas_saldo, 2) OVER w AS mcuentas_saldo_lag2, mcuentas_saldo - lag(mcuentas_saldo, 2) OVER w AS mcuentas_saldo_delta2, lag(mcuentas_saldo, 3) OVER w AS mcuentas_saldo_lag3, mcuentas_saldo - lag(mcuentas_saldo, 3) OVER w AS mcuentas_saldo_delta3, lag(mcuentas_saldo, 6) OVER w AS mcuentas_saldo_lag6, mcuentas_saldo - lag(mcuentas_saldo, 6) OVER w AS mcuentas_saldo_delta6, lag(mcuentas_saldo, 12) OVER w AS mcuentas_saldo_lag12, mcuentas_saldo - lag(mcuentas_saldo, 12) OVER w AS mcuentas_saldo_delta12 FROM panel WINDOW w AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
