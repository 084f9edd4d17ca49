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
pm AS (SELECT DISTINCT foto_mes FROM tl WHERE clase_ternaria = 'CONTINUA'),
pt AS (SELECT foto_mes, row_number() OVER (ORDER BY foto_mes DESC) - 1 AS t, count(*) OVER () AS n FROM pm),
pd AS (SELECT *, pow(2, -t / 3.0) AS d FROM pt),
ps AS (SELECT *, sum(d) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tail FROM pd),
a AS (SELECT max((n * 0.05 - t) / tail) AS a FROM ps),
rates AS (SELECT foto_mes, least(1.0, a * d) AS rate FROM ps, a),
r AS (SELECT tl.*, coalesce(rates.rate, 1.0) AS rate FROM tl LEFT JOIN rates USING (foto_mes))
SELECT numero_de_cliente, foto_mes, clase_ternaria, rate FROM r
WHERE clase_ternaria IN ('BAJA+1', 'BAJA+2') OR (clase_ternaria = 'CONTINUA' AND ('0x' || substr(md5('537919|' || 'undersample' || '|' || numero_de_cliente::VARCHAR || '|' || foto_mes::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 <= rate)
