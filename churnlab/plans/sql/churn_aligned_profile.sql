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
clean AS (SELECT numero_de_cliente, foto_mes, ctrx_quarter, CASE WHEN isnan(mpayroll) THEN NULL ELSE mpayroll END AS mpayroll FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY ctrx_quarter ASC NULLS FIRST, mpayroll ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1),
cohort AS (SELECT numero_de_cliente FROM labels WHERE foto_mes = 202105 AND clase_ternaria = 'BAJA+2'),
h AS (
  SELECT p.*, ((202105 // 100) * 12 + 202105 % 100 - ((p.foto_mes // 100) * 12 + p.foto_mes % 100))::INT AS months_before
  FROM panel p SEMI JOIN cohort c ON p.numero_de_cliente = c.numero_de_cliente
  WHERE p.foto_mes <= 202105)
SELECT months_before, count(DISTINCT numero_de_cliente) AS n,
  avg(ctrx_quarter) AS mean_ctrx_quarter, avg(mpayroll) AS mean_mpayroll
FROM h GROUP BY months_before
