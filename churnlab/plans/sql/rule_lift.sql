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
clean AS (SELECT numero_de_cliente, foto_mes, ctrx_quarter FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY ctrx_quarter ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1),
m AS (SELECT p.*, l.clase_ternaria FROM panel p JOIN labels l USING (numero_de_cliente, foto_mes)
      WHERE p.foto_mes = 202103 AND l.clase_ternaria IS NOT NULL),
a AS (
  SELECT count(*) FILTER (WHERE ctrx_quarter < 20) AS n_rule,
    count(*) FILTER (WHERE ctrx_quarter < 20 AND clase_ternaria = 'BAJA+2') AS pos_rule,
    count(*) AS n, count(*) FILTER (WHERE clase_ternaria = 'BAJA+2') AS pos,
    coalesce(sum(CASE WHEN clase_ternaria = 'BAJA+2' THEN 780000 ELSE -20000 END) FILTER (WHERE ctrx_quarter < 20), 0)::BIGINT AS gain
  FROM m)
SELECT n_rule, pos_rule, pos_rule / nullif(n_rule, 0) AS rate_rule, pos / nullif(n, 0) AS base_rate,
  (pos_rule / nullif(n_rule, 0)) / nullif(pos / nullif(n, 0), 0) AS lift, gain
FROM a
