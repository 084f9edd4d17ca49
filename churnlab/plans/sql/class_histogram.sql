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
m AS (SELECT l.clase_ternaria, p.ctrx_quarter::DOUBLE AS v FROM panel p JOIN labels l USING (numero_de_cliente, foto_mes)
      WHERE p.foto_mes = 202103 AND p.ctrx_quarter IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM m),
b AS (SELECT m.*, CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((v - r.lo) * 10 / (r.hi - r.lo)) + 1, 10) END::INT AS bin FROM m, r),
q AS (SELECT clase_ternaria, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3, max(v) AS max FROM m GROUP BY clase_ternaria)
SELECT b.clase_ternaria, b.bin, count(*) AS n, any_value(q.min) AS min, any_value(q.q1) AS q1,
  any_value(q.median) AS median, any_value(q.q3) AS q3, any_value(q.max) AS max
FROM b JOIN q ON b.clase_ternaria IS NOT DISTINCT FROM q.clase_ternaria
GROUP BY b.clase_ternaria, b.bin
