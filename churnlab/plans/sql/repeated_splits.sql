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
m AS (SELECT l.*, s.split FROM labels l CROSS JOIN (SELECT unnest(range(1, 6))::INT AS split) s
      WHERE foto_mes = 202105 AND clase_ternaria IS NOT NULL),
mu AS (SELECT *, ('0x' || substr(md5('537919|' || 'split' || split::VARCHAR || '|' || numero_de_cliente::VARCHAR || '|' || foto_mes::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 AS u FROM m)
SELECT split, numero_de_cliente, foto_mes,
  row_number() OVER w <= (3 * count(*) OVER (PARTITION BY split, clase_ternaria) + 5) // 10 AS in_test
FROM mu WINDOW w AS (PARTITION BY split, clase_ternaria ORDER BY u, numero_de_cliente)
