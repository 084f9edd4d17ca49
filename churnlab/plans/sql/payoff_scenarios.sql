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
payoffs(payoff, baja2, baja1, other) AS (
  VALUES ('base', 780000, -20000, -20000), ('double_cost', 760000, -40000, -40000), ('any_leaver', 780000, 780000, -20000)),
scored AS (
  SELECT sc.*, payoff,
    CASE clase_ternaria WHEN 'BAJA+2' THEN baja2 WHEN 'BAJA+1' THEN baja1 ELSE other END AS amount
  FROM sc JOIN labels l USING (numero_de_cliente, foto_mes) CROSS JOIN payoffs),
curve AS (
  SELECT *, row_number() OVER w AS rank,
    sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM scored WINDOW w AS (PARTITION BY recipe, meta_modelo, payoff ORDER BY prob DESC, numero_de_cliente))
SELECT recipe, meta_modelo, payoff, arg_min(rank, (-total, rank)) AS best_k, max(total)::BIGINT AS best_gain,
  sum(amount)::BIGINT AS full_gain
FROM curve GROUP BY ALL
