WITH ents AS (SELECT DISTINCT numero_de_cliente FROM snapshots),
mons AS (SELECT DISTINCT foto_mes FROM snapshots),
keys AS (SELECT DISTINCT numero_de_cliente, foto_mes FROM snapshots)
SELECT e.numero_de_cliente, m.foto_mes, (k.foto_mes IS NOT NULL) AS present
FROM ents e CROSS JOIN mons m
LEFT JOIN keys k ON k.numero_de_cliente = e.numero_de_cliente AND k.foto_mes = m.foto_mes
