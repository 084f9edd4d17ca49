WITH clean AS (SELECT numero_de_cliente, foto_mes, ctrx_quarter, cliente_antiguedad FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY ctrx_quarter ASC NULLS FIRST, cliente_antiguedad ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1),
f AS (
  SELECT numero_de_cliente, foto_mes,
    row_number() OVER h AS obs_number,
    percent_rank() OVER (PARTITION BY foto_mes ORDER BY ctrx_quarter ASC NULLS LAST) AS pct_rank,
    cume_dist() OVER (PARTITION BY foto_mes ORDER BY ctrx_quarter ASC NULLS LAST) AS cume,
    ntile(4) OVER (PARTITION BY foto_mes ORDER BY ctrx_quarter ASC NULLS LAST, numero_de_cliente) AS quartile,
    avg(ctrx_quarter) OVER m AS mov_avg, min(ctrx_quarter) OVER m AS mov_min, max(ctrx_quarter) OVER m AS mov_max,
    regr_slope(ctrx_quarter, cliente_antiguedad) OVER m AS s
  FROM panel
  WINDOW h AS (PARTITION BY numero_de_cliente ORDER BY foto_mes),
         m AS (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT numero_de_cliente, foto_mes, obs_number::INT AS obs_number, pct_rank, cume, quartile::INT AS quartile,
  mov_avg, mov_min, mov_max, CASE WHEN isnan(s) OR NOT isfinite(s) THEN NULL ELSE s END AS mov_slope
FROM f
