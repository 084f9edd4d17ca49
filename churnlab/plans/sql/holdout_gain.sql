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
sc AS (
  SELECT numero_de_cliente, foto_mes, recipe, meta_modelo, avg(prob) AS prob
  FROM scores WHERE foto_mes = 202107 GROUP BY ALL),
scored AS (
  SELECT sc.*, l.clase_ternaria,
    CASE WHEN l.clase_ternaria = 'BAJA+2' THEN 780000 ELSE -20000 END AS gain
  FROM sc JOIN labels l USING (numero_de_cliente, foto_mes)),
curve AS (
  SELECT recipe, meta_modelo, numero_de_cliente, prob, clase_ternaria, gain,
    row_number() OVER w AS rank,
    sum(gain) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gain_acum
  FROM scored WINDOW w AS (PARTITION BY recipe, meta_modelo ORDER BY prob DESC, numero_de_cliente)),
mk AS (SELECT *, ('0x' || substr(md5('537919|' || 'split' || '|' || numero_de_cliente::VARCHAR || '|' || foto_mes::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 AS u FROM labels WHERE foto_mes = 202107 AND clase_ternaria IS NOT NULL),
fk AS (SELECT numero_de_cliente, foto_mes,
         CASE WHEN row_number() OVER w <= (3 * count(*) OVER (PARTITION BY clase_ternaria) + 5) // 10 THEN 1 ELSE 2 END AS fold
       FROM mk WINDOW w AS (PARTITION BY clase_ternaria ORDER BY u, numero_de_cliente)),
j AS (SELECT s.*, f.fold FROM scored s JOIN fk f USING (numero_de_cliente, foto_mes)),
pf AS (SELECT recipe, meta_modelo, fold, coalesce(sum(gain) FILTER (WHERE prob > 0.025), 0)::BIGINT AS gain FROM j GROUP BY ALL)
SELECT recipe, meta_modelo, CASE WHEN fold = 1 THEN 'test30' ELSE 'train70' END AS part, gain,
  gain / CASE WHEN fold = 1 THEN 0.3 ELSE 0.7 END AS scaled_gain FROM pf
UNION ALL
SELECT recipe, meta_modelo, 'total', coalesce(sum(gain) FILTER (WHERE prob > 0.025), 0)::BIGINT,
  coalesce(sum(gain) FILTER (WHERE prob > 0.025), 0)::DOUBLE FROM j GROUP BY ALL
