WITH ents AS (SELECT DISTINCT numero_de_cliente FROM snapshots),
mons AS (SELECT foto_mes, lead(foto_mes, 1) OVER (ORDER BY foto_mes) AS m1,
                lead(foto_mes, 2) OVER (ORDER BY foto_mes) AS m2
         FROM (SELECT DISTINCT foto_mes FROM snapshots)),
keys AS (SELECT DISTINCT numero_de_cliente, foto_mes FROM snapshots),
grid AS (
  SELECT e.numero_de_cliente, m.foto_mes, m.m1, m.m2, (k.foto_mes IS NOT NULL) AS here
  FROM ents e CROSS JOIN mons m
  LEFT JOIN keys k ON k.numero_de_cliente = e.numero_de_cliente AND k.foto_mes = m.foto_mes),
nx AS (
  SELECT *, coalesce(lead(here, 1) OVER w, false) AS h1, coalesce(lead(here, 2) OVER w, false) AS h2
  FROM grid WINDOW w AS (PARTITION BY numero_de_cliente ORDER BY foto_mes))
SELECT numero_de_cliente, foto_mes,
  CASE WHEN m1 IS NOT NULL AND NOT h1 THEN 'BAJA+1'
       WHEN m1 IS NOT NULL AND m2 IS NOT NULL AND h1 AND NOT h2 THEN 'BAJA+2'
       WHEN m2 IS NOT NULL THEN 'CONTINUA' END AS clase_ternaria
FROM nx WHERE here
