WITH t AS (
  SELECT foto_mes, ipc_nucleo,
    CASE WHEN row_number() OVER (ORDER BY foto_mes) = 1 THEN 1.0 ELSE 1 + ipc_nucleo / 100 END AS t
  FROM price_index)
SELECT foto_mes, ipc_nucleo, product(t) OVER (ORDER BY foto_mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS factor FROM t
