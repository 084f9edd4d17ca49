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
tl AS (SELECT * FROM labels WHERE foto_mes BETWEEN 201901 AND 202107 AND foto_mes <> 202006),
s AS (SELECT * FROM tl WHERE clase_ternaria IN ('BAJA+1', 'BAJA+2') OR (clase_ternaria = 'CONTINUA' AND ('0x' || substr(md5('537919|' || 'undersample' || '|' || numero_de_cliente::VARCHAR || '|' || foto_mes::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 <= 0.05)),
b AS (SELECT clase_ternaria, count(*) AS rows_before, count(DISTINCT numero_de_cliente) AS customers_before FROM tl GROUP BY 1),
a AS (SELECT clase_ternaria, count(*) AS rows_after, count(DISTINCT numero_de_cliente) AS customers_after FROM s GROUP BY 1)
SELECT b.clase_ternaria, rows_before, customers_before, coalesce(rows_after, 0) AS rows_after,
  coalesce(customers_after, 0) AS customers_after, coalesce(rows_after, 0) / rows_before AS rate
FROM b LEFT JOIN a ON a.clase_ternaria IS NOT DISTINCT FROM b.clase_ternaria
