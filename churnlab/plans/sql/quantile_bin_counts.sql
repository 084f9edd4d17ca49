WITH clean AS (SELECT numero_de_cliente, foto_mes, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY mcuentas_saldo ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1),
e AS (SELECT list_sort(list_distinct(quantile_cont(mcuentas_saldo, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e FROM panel WHERE foto_mes = 202101 AND mcuentas_saldo IS NOT NULL),
b AS (SELECT unnest(generate_series(1, len(e) - 1)) AS bin, e FROM e),
bins AS (SELECT bin, e[bin] AS lo, e[bin + 1] AS hi, len(e) - 1 AS nb FROM b)
SELECT bin, lo, hi,
  (SELECT count(*) FROM panel p WHERE p.foto_mes = 202101 AND p.mcuentas_saldo >= lo AND (p.mcuentas_saldo < hi OR (bin = nb AND p.mcuentas_saldo <= hi))) AS n_base,
  (SELECT count(*) FROM panel p WHERE p.foto_mes = 202107 AND p.mcuentas_saldo >= lo AND (p.mcuentas_saldo < hi OR (bin = nb AND p.mcuentas_saldo <= hi))) AS n_cur
FROM bins
