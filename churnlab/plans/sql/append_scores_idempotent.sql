SELECT numero_de_cliente, foto_mes, recipe, meta_modelo, avg(prob) AS prob FROM scores GROUP BY ALL
