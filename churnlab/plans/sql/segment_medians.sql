WITH keys AS (SELECT DISTINCT numero_de_cliente, foto_mes FROM snapshots),
ordn AS (SELECT *, (foto_mes // 100) * 12 + foto_mes % 100 AS ord FROM keys),
nxt AS (
  SELECT *,
    lead(ord, 1) OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes) AS p1,
    lead(ord, 2) OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes) AS p2,
    max(ord) OVER () AS last_ord
  FROM ordn),
labels AS (
  SELECT numero_de_cliente, foto_mes,
    CASE
      WHEN ord < last_ord AND (p1 IS NULL OR p1 > ord + 1) THEN 'BAJA+1'
      WHEN ord < last_ord - 1 AND p1 = ord + 1 AND (p2 IS NULL OR p2 > ord + 2) THEN 'BAJA+2'
      WHEN ord < last_ord - 1 THEN 'CONTINUA'
    END AS clase_ternaria
  FROM nxt),
clean AS (SELECT numero_de_cliente, foto_mes, ctrx_quarter, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo, CASE WHEN isnan(mpayroll) THEN NULL ELSE mpayroll END AS mpayroll, CASE WHEN isnan(mcaja_ahorro) THEN NULL ELSE mcaja_ahorro END AS mcaja_ahorro, cliente_edad FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY ctrx_quarter ASC NULLS FIRST, mcuentas_saldo ASC NULLS FIRST, mpayroll ASC NULLS FIRST, mcaja_ahorro ASC NULLS FIRST, cliente_edad ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1),
month AS (SELECT p.*, l.clase_ternaria FROM panel p JOIN labels l USING (numero_de_cliente, foto_mes) WHERE p.foto_mes = 202105),
seg AS (
  SELECT *, ntile(4) OVER (ORDER BY ctrx_quarter ASC NULLS LAST, numero_de_cliente) AS segment
  FROM month WHERE clase_ternaria = 'BAJA+2'),
long AS (
  UNPIVOT (SELECT segment, mcuentas_saldo::DOUBLE AS mcuentas_saldo, mpayroll::DOUBLE AS mpayroll,
                  mcaja_ahorro::DOUBLE AS mcaja_ahorro, cliente_edad::DOUBLE AS cliente_edad FROM seg)
  ON mcuentas_saldo, mpayroll, mcaja_ahorro, cliente_edad INTO NAME feature VALUE value),
cells AS (SELECT DISTINCT s.segment, f.feature FROM seg s,
  (VALUES ('mcuentas_saldo'), ('mpayroll'), ('mcaja_ahorro'), ('cliente_edad')) f(feature)),
med AS (SELECT segment, feature, quantile_cont(value, 0.5) AS median FROM long GROUP BY ALL)
SELECT c.segment::INT AS segment, c.feature, m.median
FROM cells c LEFT JOIN med m USING (segment, feature)
