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
tl AS (SELECT * FROM labels WHERE foto_mes BETWEEN 201901 AND 202107 AND foto_mes <> 202006),
ent AS (SELECT numero_de_cliente, count(*) AS n_rows,
          bool_or(coalesce(clase_ternaria IN ('BAJA+1', 'BAJA+2'), false)) AS pos FROM tl GROUP BY 1),
bud AS (SELECT floor(0.75 * coalesce(sum(n_rows), 0) + 0.5) AS budget FROM ent WHERE pos),
oth AS (SELECT *, sum(n_rows) OVER (ORDER BY ('0x' || substr(md5('537919|' || 'entities' || '|' || numero_de_cliente::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0, numero_de_cliente
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM ent WHERE NOT pos),
keep AS (SELECT numero_de_cliente, pos FROM ent WHERE pos
         UNION ALL SELECT numero_de_cliente, pos FROM oth, bud WHERE cum - n_rows / 2.0 <= budget)
SELECT tl.numero_de_cliente, tl.foto_mes, keep.pos AS positive_entity FROM tl JOIN keep USING (numero_de_cliente)
