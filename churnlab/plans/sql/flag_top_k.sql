WITH fs AS (
  SELECT numero_de_cliente, foto_mes, recipe, meta_modelo, avg(prob) AS prob
  FROM scores WHERE foto_mes = 202109 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY recipe, meta_modelo ORDER BY prob DESC, numero_de_cliente) AS rank FROM fs),
ks AS (SELECT unnest([10000, 11000, 12000, 13000])::INT AS k)
SELECT recipe, meta_modelo, k, numero_de_cliente, (rank <= k)::INT AS predicted FROM r CROSS JOIN ks
