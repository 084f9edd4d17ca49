SELECT DISTINCT numero_de_cliente, foto_mes,
  CASE WHEN foto_mes = 202109 THEN 'future' ELSE 'train' END AS role
FROM snapshots
WHERE foto_mes = 202109 OR (foto_mes BETWEEN 201901 AND 202107 AND foto_mes <> 202006)
