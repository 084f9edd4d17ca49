WITH clean AS (SELECT numero_de_cliente, foto_mes, ctrx_quarter, cliente_antiguedad, CASE WHEN isnan(mpayroll) THEN NULL ELSE mpayroll END AS mpayroll, cliente_edad, CASE WHEN isnan(Visa_msaldototal) THEN NULL ELSE Visa_msaldototal END AS Visa_msaldototal, CASE WHEN isnan(Master_msaldototal) THEN NULL ELSE Master_msaldototal END AS Master_msaldototal FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY ctrx_quarter ASC NULLS FIRST, cliente_antiguedad ASC NULLS FIRST, mpayroll ASC NULLS FIRST, cliente_edad ASC NULLS FIRST, Visa_msaldototal ASC NULLS FIRST, Master_msaldototal ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1)
SELECT numero_de_cliente, foto_mes, (foto_mes % 100)::INT AS month_of_year,
  CASE WHEN cliente_antiguedad = 1 THEN ctrx_quarter * 5.0 WHEN cliente_antiguedad = 2 THEN ctrx_quarter * 2.0
       WHEN cliente_antiguedad = 3 THEN ctrx_quarter * 1.2 ELSE ctrx_quarter::DOUBLE END AS ctrx_quarter_norm,
  mpayroll / nullif(cliente_edad, 0) AS payroll_per_age,
  coalesce(Visa_msaldototal, 0) + coalesce(Master_msaldototal, 0) AS card_balance,
  Visa_msaldototal + Master_msaldototal AS card_balance_strict,
  greatest(Visa_msaldototal, Master_msaldototal) AS card_max,
  least(Visa_msaldototal, Master_msaldototal) AS card_min
FROM panel
