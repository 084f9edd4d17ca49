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
mk AS (SELECT l.*, s.split FROM labels l CROSS JOIN (SELECT unnest(range(1, 51))::INT AS split) s
       WHERE foto_mes = 202107 AND clase_ternaria IS NOT NULL),
mu AS (SELECT *, ('0x' || substr(md5('537919|' || 'split' || split::VARCHAR || '|' || numero_de_cliente::VARCHAR || '|' || foto_mes::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 AS u FROM mk),
fk AS (SELECT split, numero_de_cliente, foto_mes,
         row_number() OVER w <= (3 * count(*) OVER (PARTITION BY split, clase_ternaria) + 5) // 10 AS in_test
       FROM mu WINDOW w AS (PARTITION BY split, clase_ternaria ORDER BY u, numero_de_cliente)),
j AS (SELECT s.*, f.split, f.in_test FROM scored s JOIN fk f USING (numero_de_cliente, foto_mes) WHERE s.meta_modelo = 1),
g AS (SELECT split, in_test,
        coalesce(sum(gain) FILTER (WHERE prob > 0.025 AND recipe = 'recipe_a'), 0) AS ga,
        coalesce(sum(gain) FILTER (WHERE prob > 0.025 AND recipe = 'recipe_b'), 0) AS gb
      FROM j GROUP BY ALL),
w AS (SELECT split, in_test, CASE WHEN ga > gb THEN 'recipe_a' WHEN gb > ga THEN 'recipe_b' ELSE 'tie' END AS winner FROM g)
SELECT t.winner AS winner_test, r.winner AS winner_train, count(*) AS n
FROM w t JOIN w r ON t.split = r.split AND t.in_test AND NOT r.in_test
GROUP BY ALL
