WITH fs AS (
  SELECT numero_de_cliente, foto_mes, recipe, meta_modelo, avg(prob) AS prob
  FROM scores WHERE foto_mes = 202109 GROUP BY ALL),
means AS (SELECT recipe, numero_de_cliente, sum(prob::DECIMAL(38,12))::DOUBLE / count(prob) AS prob FROM fs GROUP BY ALL),
a AS (SELECT numero_de_cliente, prob AS prob_a FROM means WHERE recipe = 'recipe_a'),
b AS (SELECT numero_de_cliente, prob AS prob_b FROM means WHERE recipe = 'recipe_b'),
bl AS (SELECT *, row_number() OVER (ORDER BY prob DESC, numero_de_cliente)::INT AS rank
       FROM (SELECT a.numero_de_cliente, prob_a, prob_b, (prob_a + prob_b) / 2 AS prob FROM a JOIN b USING (numero_de_cliente)))
SELECT numero_de_cliente, prob_a, prob_b, prob, rank FROM bl WHERE rank <= 12000
