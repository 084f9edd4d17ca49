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
sized AS (SELECT *, count(*) OVER (PARTITION BY recipe, meta_modelo) AS n FROM curve),
pl AS (
  SELECT recipe, meta_modelo, rank, n,
    sum(gain_acum) OVER (PARTITION BY recipe, meta_modelo ORDER BY rank ROWS BETWEEN 1000 PRECEDING AND 1000 FOLLOWING) AS fs
  FROM sized),
ok AS (SELECT * FROM pl WHERE rank - 1000 >= 1 AND rank + 1000 <= n),
best AS (SELECT recipe, meta_modelo, max(fs) AS mfs, arg_min(rank, (-fs, rank)) AS r FROM ok GROUP BY ALL),
groups AS (SELECT DISTINCT recipe, meta_modelo FROM curve)
SELECT g.recipe, g.meta_modelo, b.mfs / 2001.0 AS plateau_gain, b.r::BIGINT AS plateau_rank
FROM groups g LEFT JOIN best b USING (recipe, meta_modelo)
