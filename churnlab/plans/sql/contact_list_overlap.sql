WITH fs AS (
  SELECT numero_de_cliente, foto_mes, recipe, meta_modelo, avg(prob) AS prob
  FROM scores WHERE foto_mes = 202109 GROUP BY ALL),
means AS (SELECT recipe, numero_de_cliente, sum(prob::DECIMAL(38,12))::DOUBLE / count(prob) AS prob FROM fs GROUP BY ALL),
a AS (SELECT numero_de_cliente, prob AS prob_a FROM means WHERE recipe = 'recipe_a'),
b AS (SELECT numero_de_cliente, prob AS prob_b FROM means WHERE recipe = 'recipe_b'),
bl AS (SELECT *, row_number() OVER (ORDER BY prob DESC, numero_de_cliente)::INT AS rank
       FROM (SELECT a.numero_de_cliente, prob_a, prob_b, (prob_a + prob_b) / 2 AS prob FROM a JOIN b USING (numero_de_cliente))),
la AS (SELECT numero_de_cliente FROM (SELECT numero_de_cliente, row_number() OVER (ORDER BY prob_a DESC, numero_de_cliente) AS r FROM a) WHERE r <= 12000),
lb AS (SELECT numero_de_cliente FROM (SELECT numero_de_cliente, row_number() OVER (ORDER BY prob_b DESC, numero_de_cliente) AS r FROM b) WHERE r <= 12000),
lc AS (SELECT numero_de_cliente FROM bl WHERE rank <= 12000)
SELECT 'a&b' AS lists, (SELECT count(*) FROM (SELECT * FROM la INTERSECT SELECT * FROM lb)) AS n_common
UNION ALL SELECT 'a&blend', (SELECT count(*) FROM (SELECT * FROM la INTERSECT SELECT * FROM lc))
UNION ALL SELECT 'b&blend', (SELECT count(*) FROM (SELECT * FROM lb INTERSECT SELECT * FROM lc))
UNION ALL SELECT 'a&b&blend', (SELECT count(*) FROM (SELECT * FROM la INTERSECT SELECT * FROM lb INTERSECT SELECT * FROM lc))
