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
once AS (
  SELECT numero_de_cliente, foto_mes, recipe, meta_modelo, avg(prob) AS prob
  FROM scores WHERE foto_mes IN (202107, 202109) GROUP BY ALL),
means AS (
  SELECT foto_mes, recipe, numero_de_cliente, round(sum(prob::DECIMAL(38,12))::DOUBLE / count(prob), 12) AS score
  FROM once GROUP BY ALL),
learned AS (
  SELECT recipe, score, count(*) AS n, count(*) FILTER (WHERE clase_ternaria = 'BAJA+2') AS hits
  FROM means JOIN labels USING (numero_de_cliente, foto_mes) WHERE foto_mes = 202107 GROUP BY ALL),
points AS (
  SELECT *, row_number() OVER w AS i, sum(n) OVER w AS upto, sum(hits) OVER w AS hits_upto
  FROM learned WINDOW w AS (PARTITION BY recipe ORDER BY score)),
-- The fitted value at i is the highest, over all starts up to i, of the lowest mean of a run that ends at i or later.
runs AS (
  SELECT a.recipe, a.i AS first, b.i AS last,
    (b.hits_upto - a.hits_upto + a.hits) / (b.upto - a.upto + a.n) AS mean
  FROM points a JOIN points b ON a.recipe = b.recipe AND a.i <= b.i),
lowest AS (
  SELECT recipe, last AS i, min(mean) OVER (
    PARTITION BY recipe, first ORDER BY last ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS m
  FROM runs),
steps AS (
  SELECT recipe, score, max(m) AS p FROM lowest JOIN points USING (recipe, i) GROUP BY ALL),
below AS (
  SELECT f.*, s.score AS s0, s.p AS p0
  FROM (SELECT * FROM means WHERE foto_mes = 202109) f ASOF LEFT JOIN steps s ON f.recipe = s.recipe AND f.score >= s.score),
around AS (
  SELECT b.*, s.score AS s1, s.p AS p1
  FROM below b ASOF LEFT JOIN steps s ON b.recipe = s.recipe AND b.score <= s.score),
placed AS (
  SELECT recipe, numero_de_cliente, score,
    round(CASE WHEN s0 IS NULL THEN p1 WHEN s1 IS NULL OR s0 = s1 THEN p0
      ELSE p0 + (p1 - p0) * (score - s0) / (s1 - s0) END, 12) AS prob
  FROM around)
SELECT recipe, numero_de_cliente, score, prob,
  round(780000 * prob - 20000 * (1 - prob), 2) AS expected_gain, (prob > 0.025)::INT AS contact
FROM placed
