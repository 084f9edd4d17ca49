WITH fs AS (
  SELECT numero_de_cliente, foto_mes, recipe, meta_modelo, avg(prob) AS prob
  FROM scores WHERE foto_mes = 202109 GROUP BY ALL),
means AS (SELECT recipe, numero_de_cliente, sum(prob::DECIMAL(38,12))::DOUBLE / count(prob) AS prob FROM fs GROUP BY ALL)
SELECT numero_de_cliente, prob, rank FROM (
  SELECT numero_de_cliente, prob, row_number() OVER (ORDER BY prob DESC, numero_de_cliente)::INT AS rank
  FROM means WHERE recipe = 'recipe_a') WHERE rank <= 12000
