WITH split AS (
  SELECT DISTINCT file_id, received, line_no,
         string_split(line, CASE WHEN file_name LIKE '%.tsv' THEN chr(9) ELSE ',' END) AS cells
  FROM snapshot_files
), headers AS (
  SELECT file_id, cells AS names FROM split WHERE line_no = 1
), lines AS (
  SELECT file_id, received, line_no, cells, names
  FROM split JOIN headers USING (file_id)
  WHERE line_no > 1 AND len(cells) = len(names)
), sent AS (
  SELECT file_id, received, line_no,
         TRY_CAST(cells[list_position(names, 'numero_de_cliente')] AS BIGINT) AS numero_de_cliente,
         TRY_CAST(cells[list_position(names, 'foto_mes')] AS INTEGER) AS foto_mes,
         TRY_CAST(cells[list_position(names, 'cliente_antiguedad')] AS INTEGER) AS cliente_antiguedad,
         TRY_CAST(cells[list_position(names, 'ctrx_quarter')] AS INTEGER) AS ctrx_quarter,
         TRY_CAST(cells[list_position(names, 'mcuentas_saldo')] AS DOUBLE) AS mcuentas_saldo,
         TRY_CAST(cells[list_position(names, 'mpayroll')] AS DOUBLE) AS mpayroll
  FROM lines
), newest AS (
  SELECT numero_de_cliente, foto_mes, file_id, cliente_antiguedad, ctrx_quarter, mcuentas_saldo, mpayroll
  FROM sent
  WHERE numero_de_cliente IS NOT NULL AND foto_mes IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY numero_de_cliente, foto_mes ORDER BY received DESC, file_id DESC, line_no DESC) = 1
), panel AS (
  SELECT numero_de_cliente, foto_mes, NULL::BIGINT AS file_id,
         cliente_antiguedad, ctrx_quarter, mcuentas_saldo, mpayroll
  FROM snapshots ANTI JOIN newest USING (numero_de_cliente, foto_mes)
  QUALIFY row_number() OVER (
    PARTITION BY numero_de_cliente, foto_mes
    ORDER BY cliente_antiguedad NULLS FIRST, ctrx_quarter NULLS FIRST,
             mcuentas_saldo NULLS FIRST, mpayroll NULLS FIRST) = 1
  UNION ALL
  SELECT * FROM newest
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes)::DOUBLE AS x FROM panel
), features AS (
  SELECT numero_de_cliente, foto_mes,
    lag(ctrx_quarter, 1) OVER w AS ctrx_quarter_lag1, ctrx_quarter - lag(ctrx_quarter, 1) OVER w AS ctrx_quarter_delta1,
    lag(ctrx_quarter, 2) OVER w AS ctrx_quarter_lag2, ctrx_quarter - lag(ctrx_quarter, 2) OVER w AS ctrx_quarter_delta2,
    CASE WHEN count(ctrx_quarter) OVER f >= 2 THEN regr_slope(ctrx_quarter, x) OVER f END AS ctrx_quarter_tend6,
    CASE WHEN count(ctrx_quarter) OVER f >= 2 THEN avg(ctrx_quarter) OVER f END AS ctrx_quarter_avg6,
    lag(mpayroll, 1) OVER w AS mpayroll_lag1, mpayroll - lag(mpayroll, 1) OVER w AS mpayroll_delta1,
    lag(mpayroll, 2) OVER w AS mpayroll_lag2, mpayroll - lag(mpayroll, 2) OVER w AS mpayroll_delta2,
    CASE WHEN count(mpayroll) OVER f >= 2 THEN regr_slope(mpayroll, x) OVER f END AS mpayroll_tend6,
    CASE WHEN count(mpayroll) OVER f >= 2 THEN avg(mpayroll) OVER f END AS mpayroll_avg6,
    lag(mcuentas_saldo, 1) OVER w AS mcuentas_saldo_lag1, mcuentas_saldo - lag(mcuentas_saldo, 1) OVER w AS mcuentas_saldo_delta1,
    lag(mcuentas_saldo, 2) OVER w AS mcuentas_saldo_lag2, mcuentas_saldo - lag(mcuentas_saldo, 2) OVER w AS mcuentas_saldo_delta2,
    CASE WHEN count(mcuentas_saldo) OVER f >= 2 THEN regr_slope(mcuentas_saldo, x) OVER f END AS mcuentas_saldo_tend6,
    CASE WHEN count(mcuentas_saldo) OVER f >= 2 THEN avg(mcuentas_saldo) OVER f END AS mcuentas_saldo_avg6
  FROM numbered
  WINDOW w AS (PARTITION BY numero_de_cliente ORDER BY foto_mes),
         f AS (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT * FROM features WHERE foto_mes >= (SELECT min(foto_mes) FROM newest)
