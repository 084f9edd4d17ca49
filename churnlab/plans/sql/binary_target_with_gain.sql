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
  FROM nxt)
SELECT numero_de_cliente, foto_mes, clase_ternaria,
  (clase_ternaria = 'BAJA+2')::INT AS target_baja2,
  (clase_ternaria IN ('BAJA+1', 'BAJA+2'))::INT AS target_any,
  (CASE WHEN clase_ternaria = 'BAJA+2' THEN 780000 ELSE -20000 END)::BIGINT AS gain
FROM labels WHERE clase_ternaria IS NOT NULL
