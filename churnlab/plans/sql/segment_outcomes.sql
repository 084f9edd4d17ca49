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
clean AS (SELECT numero_de_cliente, foto_mes, ctrx_quarter FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY ctrx_quarter ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1),
month AS (SELECT p.*, l.clase_ternaria FROM panel p JOIN labels l USING (numero_de_cliente, foto_mes) WHERE p.foto_mes = 202105),
seg AS (
  SELECT *, ntile(4) OVER (ORDER BY ctrx_quarter ASC NULLS LAST, numero_de_cliente) AS segment
  FROM month WHERE clase_ternaria = 'BAJA+2'),
rows AS (
  SELECT segment, clase_ternaria, ctrx_quarter FROM seg
  UNION ALL
  SELECT 0, clase_ternaria, ctrx_quarter FROM month WHERE clase_ternaria = 'CONTINUA')
SELECT segment::INT AS segment, count(*) AS n,
  count(*) FILTER (WHERE clase_ternaria = 'BAJA+2') AS n_baja2,
  count(*) FILTER (WHERE clase_ternaria = 'CONTINUA') AS n_continua,
  avg(ctrx_quarter) AS mean_ctrx
FROM rows GROUP BY segment
