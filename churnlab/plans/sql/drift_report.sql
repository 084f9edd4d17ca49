WITH clean AS (SELECT numero_de_cliente, foto_mes, active_quarter, cliente_vip, internet, cliente_edad, cliente_antiguedad, CASE WHEN isnan(mrentabilidad) THEN NULL ELSE mrentabilidad END AS mrentabilidad, CASE WHEN isnan(mrentabilidad_annual) THEN NULL ELSE mrentabilidad_annual END AS mrentabilidad_annual, CASE WHEN isnan(mcomisiones) THEN NULL ELSE mcomisiones END AS mcomisiones, CASE WHEN isnan(mactivos_margen) THEN NULL ELSE mactivos_margen END AS mactivos_margen, CASE WHEN isnan(mpasivos_margen) THEN NULL ELSE mpasivos_margen END AS mpasivos_margen, cproductos, tcuentas, ccuenta_corriente, CASE WHEN isnan(mcuenta_corriente) THEN NULL ELSE mcuenta_corriente END AS mcuenta_corriente, ccaja_ahorro, CASE WHEN isnan(mcaja_ahorro) THEN NULL ELSE mcaja_ahorro END AS mcaja_ahorro, CASE WHEN isnan(mcaja_ahorro_dolares) THEN NULL ELSE mcaja_ahorro_dolares END AS mcaja_ahorro_dolares, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo, ctarjeta_debito, ctarjeta_debito_transacciones, CASE WHEN isnan(mautoservicio) THEN NULL ELSE mautoservicio END AS mautoservicio, ctarjeta_visa, ctarjeta_visa_transacciones, CASE WHEN isnan(mtarjeta_visa_consumo) THEN NULL ELSE mtarjeta_visa_consumo END AS mtarjeta_visa_consumo, ctarjeta_master, ctarjeta_master_transacciones, CASE WHEN isnan(mtarjeta_master_consumo) THEN NULL ELSE mtarjeta_master_consumo END AS mtarjeta_master_consumo, cprestamos_personales, CASE WHEN isnan(mprestamos_personales) THEN NULL ELSE mprestamos_personales END AS mprestamos_personales, cprestamos_hipotecarios, CASE WHEN isnan(mprestamos_hipotecarios) THEN NULL ELSE mprestamos_hipotecarios END AS mprestamos_hipotecarios, cplazo_fijo, CASE WHEN isnan(mplazo_fijo_pesos) THEN NULL ELSE mplazo_fijo_pesos END AS mplazo_fijo_pesos, cpayroll_trx, CASE WHEN isnan(mpayroll) THEN NULL ELSE mpayroll END AS mpayroll, ccomisiones_otras, CASE WHEN isnan(mcomisiones_otras) THEN NULL ELSE mcomisiones_otras END AS mcomisiones_otras, ccajeros_propios_descuentos, CASE WHEN isnan(mcajeros_propios_descuentos) THEN NULL ELSE mcajeros_propios_descuentos END AS mcajeros_propios_descuentos, ctransferencias_recibidas, CASE WHEN isnan(mtransferencias_recibidas) THEN NULL ELSE mtransferencias_recibidas END AS mtransferencias_recibidas, ctransferencias_emitidas, CASE WHEN isnan(mtransferencias_emitidas) THEN NULL ELSE mtransferencias_emitidas END AS mtransferencias_emitidas, ccallcenter_transacciones, chomebanking_transacciones, ccajas_transacciones, cmobile_app_trx, ctrx_quarter, Visa_status, CASE WHEN isnan(Visa_msaldototal) THEN NULL ELSE Visa_msaldototal END AS Visa_msaldototal, CASE WHEN isnan(Visa_mlimitecompra) THEN NULL ELSE Visa_mlimitecompra END AS Visa_mlimitecompra, CASE WHEN isnan(Visa_mpagominimo) THEN NULL ELSE Visa_mpagominimo END AS Visa_mpagominimo, Visa_Fvencimiento, Visa_Finiciomora, Master_status, CASE WHEN isnan(Master_msaldototal) THEN NULL ELSE Master_msaldototal END AS Master_msaldototal, CASE WHEN isnan(Master_mlimitecompra) THEN NULL ELSE Master_mlimitecompra END AS Master_mlimitecompra, CASE WHEN isnan(Master_mpagominimo) THEN NULL ELSE Master_mpagominimo END AS Master_mpagominimo, Master_Fvencimiento, Master_Finiciomora FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY active_quarter ASC NULLS FIRST, cliente_vip ASC NULLS FIRST, internet ASC NULLS FIRST, cliente_edad ASC NULLS FIRST, cliente_antiguedad ASC NULLS FIRST, mrentabilidad ASC NULLS FIRST, mrentabilidad_annual ASC NULLS FIRST, mcomisiones ASC NULLS FIRST, mactivos_margen ASC NULLS FIRST, mpasivos_margen ASC NULLS FIRST, cproductos ASC NULLS FIRST, tcuentas ASC NULLS FIRST, ccuenta_corriente ASC NULLS FIRST, mcuenta_corriente ASC NULLS FIRST, ccaja_ahorro ASC NULLS FIRST, mcaja_ahorro ASC NULLS FIRST, mcaja_ahorro_dolares ASC NULLS FIRST, mcuentas_saldo ASC NULLS FIRST, ctarjeta_debito ASC NULLS FIRST, ctarjeta_debito_transacciones ASC NULLS FIRST, mautoservicio ASC NULLS FIRST, ctarjeta_visa ASC NULLS FIRST, ctarjeta_visa_transacciones ASC NULLS FIRST, mtarjeta_visa_consumo ASC NULLS FIRST, ctarjeta_master ASC NULLS FIRST, ctarjeta_master_transacciones ASC NULLS FIRST, mtarjeta_master_consumo ASC NULLS FIRST, cprestamos_personales ASC NULLS FIRST, mprestamos_personales ASC NULLS FIRST, cprestamos_hipotecarios ASC NULLS FIRST, mprestamos_hipotecarios ASC NULLS FIRST, cplazo_fijo ASC NULLS FIRST, mplazo_fijo_pesos ASC NULLS FIRST, cpayroll_trx ASC NULLS FIRST, mpayroll ASC NULLS FIRST, ccomisiones_otras ASC NULLS FIRST, mcomisiones_otras ASC NULLS FIRST, ccajeros_propios_descuentos ASC NULLS FIRST, mcajeros_propios_descuentos ASC NULLS FIRST, ctransferencias_recibidas ASC NULLS FIRST, mtransferencias_recibidas ASC NULLS FIRST, ctransferencias_emitidas ASC NULLS FIRST, mtransferencias_emitidas ASC NULLS FIRST, ccallcenter_transacciones ASC NULLS FIRST, chomebanking_transacciones ASC NULLS FIRST, ccajas_transacciones ASC NULLS FIRST, cmobile_app_trx ASC NULLS FIRST, ctrx_quarter ASC NULLS FIRST, Visa_status ASC NULLS FIRST, Visa_msaldototal ASC NULLS FIRST, Visa_mlimitecompra ASC NULLS FIRST, Visa_mpagominimo ASC NULLS FIRST, Visa_Fvencimiento ASC NULLS FIRST, Visa_Finiciomora ASC NULLS FIRST, Master_status ASC NULLS FIRST, Master_msaldototal ASC NULLS FIRST, Master_mlimitecompra ASC NULLS FIRST, Master_mpagominimo ASC NULLS FIRST, Master_Fvencimiento ASC NULLS FIRST, Master_Finiciomora ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1),
long AS (
  SELECT foto_mes, "column", value FROM (SELECT foto_mes, active_quarter::DOUBLE AS active_quarter, cliente_vip::DOUBLE AS cliente_vip, internet::DOUBLE AS internet, cliente_edad::DOUBLE AS cliente_edad, cliente_antiguedad::DOUBLE AS cliente_antiguedad, mrentabilidad::DOUBLE AS mrentabilidad, mrentabilidad_annual::DOUBLE AS mrentabilidad_annual, mcomisiones::DOUBLE AS mcomisiones, mactivos_margen::DOUBLE AS mactivos_margen, mpasivos_margen::DOUBLE AS mpasivos_margen, cproductos::DOUBLE AS cproductos, tcuentas::DOUBLE AS tcuentas, ccuenta_corriente::DOUBLE AS ccuenta_corriente, mcuenta_corriente::DOUBLE AS mcuenta_corriente, ccaja_ahorro::DOUBLE AS ccaja_ahorro, mcaja_ahorro::DOUBLE AS mcaja_ahorro, mcaja_ahorro_dolares::DOUBLE AS mcaja_ahorro_dolares, mcuentas_saldo::DOUBLE AS mcuentas_saldo, ctarjeta_debito::DOUBLE AS ctarjeta_debito, ctarjeta_debito_transacciones::DOUBLE AS ctarjeta_debito_transacciones, mautoservicio::DOUBLE AS mautoservicio, ctarjeta_visa::DOUBLE AS ctarjeta_visa, ctarjeta_visa_transacciones::DOUBLE AS ctarjeta_visa_transacciones, mtarjeta_visa_consumo::DOUBLE AS mtarjeta_visa_consumo, ctarjeta_master::DOUBLE AS ctarjeta_master, ctarjeta_master_transacciones::DOUBLE AS ctarjeta_master_transacciones, mtarjeta_master_consumo::DOUBLE AS mtarjeta_master_consumo, cprestamos_personales::DOUBLE AS cprestamos_personales, mprestamos_personales::DOUBLE AS mprestamos_personales, cprestamos_hipotecarios::DOUBLE AS cprestamos_hipotecarios, mprestamos_hipotecarios::DOUBLE AS mprestamos_hipotecarios, cplazo_fijo::DOUBLE AS cplazo_fijo, mplazo_fijo_pesos::DOUBLE AS mplazo_fijo_pesos, cpayroll_trx::DOUBLE AS cpayroll_trx, mpayroll::DOUBLE AS mpayroll, ccomisiones_otras::DOUBLE AS ccomisiones_otras, mcomisiones_otras::DOUBLE AS mcomisiones_otras, ccajeros_propios_descuentos::DOUBLE AS ccajeros_propios_descuentos, mcajeros_propios_descuentos::DOUBLE AS mcajeros_propios_descuentos, ctransferencias_recibidas::DOUBLE AS ctransferencias_recibidas, mtransferencias_recibidas::DOUBLE AS mtransferencias_recibidas, ctransferencias_emitidas::DOUBLE AS ctransferencias_emitidas, mtransferencias_emitidas::DOUBLE AS mtransferencias_emitidas, ccallcenter_transacciones::DOUBLE AS ccallcenter_transacciones, chomebanking_transacciones::DOUBLE AS chomebanking_transacciones, ccajas_transacciones::DOUBLE AS ccajas_transacciones, cmobile_app_trx::DOUBLE AS cmobile_app_trx, ctrx_quarter::DOUBLE AS ctrx_quarter, Visa_status::DOUBLE AS Visa_status, Visa_msaldototal::DOUBLE AS Visa_msaldototal, Visa_mlimitecompra::DOUBLE AS Visa_mlimitecompra, Visa_mpagominimo::DOUBLE AS Visa_mpagominimo, Visa_Fvencimiento::DOUBLE AS Visa_Fvencimiento, Visa_Finiciomora::DOUBLE AS Visa_Finiciomora, Master_status::DOUBLE AS Master_status, Master_msaldototal::DOUBLE AS Master_msaldototal, Master_mlimitecompra::DOUBLE AS Master_mlimitecompra, Master_mpagominimo::DOUBLE AS Master_mpagominimo, Master_Fvencimiento::DOUBLE AS Master_Fvencimiento, Master_Finiciomora::DOUBLE AS Master_Finiciomora FROM panel)
  UNPIVOT INCLUDE NULLS (value FOR "column" IN (active_quarter, cliente_vip, internet, cliente_edad, cliente_antiguedad, mrentabilidad, mrentabilidad_annual, mcomisiones, mactivos_margen, mpasivos_margen, cproductos, tcuentas, ccuenta_corriente, mcuenta_corriente, ccaja_ahorro, mcaja_ahorro, mcaja_ahorro_dolares, mcuentas_saldo, ctarjeta_debito, ctarjeta_debito_transacciones, mautoservicio, ctarjeta_visa, ctarjeta_visa_transacciones, mtarjeta_visa_consumo, ctarjeta_master, ctarjeta_master_transacciones, mtarjeta_master_consumo, cprestamos_personales, mprestamos_personales, cprestamos_hipotecarios, mprestamos_hipotecarios, cplazo_fijo, mplazo_fijo_pesos, cpayroll_trx, mpayroll, ccomisiones_otras, mcomisiones_otras, ccajeros_propios_descuentos, mcajeros_propios_descuentos, ctransferencias_recibidas, mtransferencias_recibidas, ctransferencias_emitidas, mtransferencias_emitidas, ccallcenter_transacciones, chomebanking_transacciones, ccajas_transacciones, cmobile_app_trx, ctrx_quarter, Visa_status, Visa_msaldototal, Visa_mlimitecompra, Visa_mpagominimo, Visa_Fvencimiento, Visa_Finiciomora, Master_status, Master_msaldototal, Master_mlimitecompra, Master_mpagominimo, Master_Fvencimiento, Master_Finiciomora))),
edges AS (SELECT "column", list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
          FROM long WHERE foto_mes = 202101 AND value IS NOT NULL GROUP BY "column"),
tot AS (SELECT foto_mes, "column", count(*) AS rows, count(value) AS nonnull FROM long GROUP BY ALL),
bx AS (SELECT "column", unnest(generate_series(1, len(e) - 1)) AS bin, e FROM edges),
bins AS (SELECT "column", bin, e[bin] AS lo, e[bin + 1] AS hi, len(e) - 1 AS nb FROM bx),
cnt AS (SELECT l.foto_mes, b."column", b.bin, count(*) AS n FROM long l JOIN bins b
          ON l."column" = b."column" AND l.value >= b.lo AND (l.value < b.hi OR (b.bin = b.nb AND l.value <= b.hi))
        GROUP BY ALL),
cells AS (SELECT t.foto_mes, t."column", t.rows, t.nonnull, b.bin, coalesce(c.n, 0) AS n
          FROM tot t JOIN bins b ON t."column" = b."column"
          LEFT JOIN cnt c ON c.foto_mes = t.foto_mes AND c."column" = t."column" AND c.bin = b.bin),
base AS (SELECT "column", bin, n AS n_e, nonnull AS nn_e FROM cells WHERE foto_mes = 202101),
j AS (SELECT c.*, CASE WHEN c.nonnull > 0 THEN c.n / c.nonnull ELSE 0 END AS a,
             CASE WHEN b.nn_e > 0 THEN b.n_e / b.nn_e ELSE 0 END AS ee
      FROM cells c JOIN base b USING ("column", bin)),
per AS (SELECT foto_mes, "column", sum(CASE WHEN a > 0 AND ee > 0 THEN (a - ee) * ln(a / ee) ELSE 0 END) AS s,
          count(*) FILTER (WHERE (a = 0) <> (ee = 0)) AS empty FROM j GROUP BY ALL),
nl AS (SELECT t.foto_mes, t."column", (t.rows - t.nonnull) / t.rows AS an, (tb.rows - tb.nonnull) / tb.rows AS en
       FROM tot t JOIN tot tb ON tb."column" = t."column" AND tb.foto_mes = 202101),
psi AS (
  SELECT t.foto_mes, t."column",
    CASE WHEN coalesce(p.empty, 1) > 0 THEN NULL
         ELSE p.s + CASE WHEN n.an > 0 AND n.en > 0 THEN (n.an - n.en) * ln(n.an / n.en) ELSE 0 END END AS psi,
    coalesce(p.empty, 1)::INT AS empty_bins
  FROM tot t LEFT JOIN per p USING (foto_mes, "column") JOIN nl n USING (foto_mes, "column")),
nr AS (SELECT 'active_quarter' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND active_quarter IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND active_quarter IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cliente_vip' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cliente_vip IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cliente_vip IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'internet' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND internet IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND internet IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cliente_edad' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cliente_edad IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cliente_edad IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cliente_antiguedad' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cliente_antiguedad IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cliente_antiguedad IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mrentabilidad' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mrentabilidad IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mrentabilidad IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mrentabilidad_annual' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mrentabilidad_annual IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mrentabilidad_annual IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcomisiones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcomisiones IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcomisiones IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mactivos_margen' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mactivos_margen IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mactivos_margen IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mpasivos_margen' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mpasivos_margen IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mpasivos_margen IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cproductos' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cproductos IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cproductos IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'tcuentas' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND tcuentas IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND tcuentas IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ccuenta_corriente' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ccuenta_corriente IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ccuenta_corriente IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcuenta_corriente' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcuenta_corriente IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcuenta_corriente IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ccaja_ahorro' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ccaja_ahorro IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ccaja_ahorro IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcaja_ahorro' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcaja_ahorro IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcaja_ahorro IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcaja_ahorro_dolares' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcaja_ahorro_dolares IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcaja_ahorro_dolares IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcuentas_saldo' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcuentas_saldo IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcuentas_saldo IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctarjeta_debito' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctarjeta_debito IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctarjeta_debito IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctarjeta_debito_transacciones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctarjeta_debito_transacciones IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctarjeta_debito_transacciones IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mautoservicio' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mautoservicio IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mautoservicio IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctarjeta_visa' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctarjeta_visa IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctarjeta_visa IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctarjeta_visa_transacciones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctarjeta_visa_transacciones IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctarjeta_visa_transacciones IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mtarjeta_visa_consumo' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mtarjeta_visa_consumo IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mtarjeta_visa_consumo IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctarjeta_master' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctarjeta_master IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctarjeta_master IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctarjeta_master_transacciones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctarjeta_master_transacciones IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctarjeta_master_transacciones IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mtarjeta_master_consumo' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mtarjeta_master_consumo IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mtarjeta_master_consumo IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cprestamos_personales' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cprestamos_personales IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cprestamos_personales IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mprestamos_personales' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mprestamos_personales IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mprestamos_personales IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cprestamos_hipotecarios' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cprestamos_hipotecarios IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cprestamos_hipotecarios IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mprestamos_hipotecarios' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mprestamos_hipotecarios IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mprestamos_hipotecarios IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cplazo_fijo' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cplazo_fijo IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cplazo_fijo IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mplazo_fijo_pesos' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mplazo_fijo_pesos IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mplazo_fijo_pesos IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cpayroll_trx' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cpayroll_trx IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cpayroll_trx IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mpayroll' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mpayroll IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mpayroll IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ccomisiones_otras' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ccomisiones_otras IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ccomisiones_otras IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcomisiones_otras' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcomisiones_otras IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcomisiones_otras IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ccajeros_propios_descuentos' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ccajeros_propios_descuentos IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ccajeros_propios_descuentos IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcajeros_propios_descuentos' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcajeros_propios_descuentos IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcajeros_propios_descuentos IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctransferencias_recibidas' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctransferencias_recibidas IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctransferencias_recibidas IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mtransferencias_recibidas' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mtransferencias_recibidas IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mtransferencias_recibidas IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctransferencias_emitidas' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctransferencias_emitidas IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctransferencias_emitidas IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mtransferencias_emitidas' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mtransferencias_emitidas IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mtransferencias_emitidas IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ccallcenter_transacciones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ccallcenter_transacciones IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ccallcenter_transacciones IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'chomebanking_transacciones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND chomebanking_transacciones IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND chomebanking_transacciones IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ccajas_transacciones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ccajas_transacciones IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ccajas_transacciones IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cmobile_app_trx' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cmobile_app_trx IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cmobile_app_trx IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctrx_quarter' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctrx_quarter IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctrx_quarter IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Visa_status' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Visa_status IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Visa_status IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Visa_msaldototal' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Visa_msaldototal IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Visa_msaldototal IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Visa_mlimitecompra' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Visa_mlimitecompra IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Visa_mlimitecompra IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Visa_mpagominimo' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Visa_mpagominimo IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Visa_mpagominimo IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Visa_Fvencimiento' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Visa_Fvencimiento IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Visa_Fvencimiento IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Visa_Finiciomora' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Visa_Finiciomora IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Visa_Finiciomora IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Master_status' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Master_status IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Master_status IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Master_msaldototal' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Master_msaldototal IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Master_msaldototal IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Master_mlimitecompra' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Master_mlimitecompra IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Master_mlimitecompra IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Master_mpagominimo' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Master_mpagominimo IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Master_mpagominimo IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Master_Fvencimiento' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Master_Fvencimiento IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Master_Fvencimiento IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Master_Finiciomora' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Master_Finiciomora IS NULL) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Master_Finiciomora IS NULL) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel),
zr AS (SELECT 'active_quarter' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND active_quarter = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND active_quarter = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cliente_vip' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cliente_vip = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cliente_vip = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'internet' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND internet = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND internet = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cliente_edad' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cliente_edad = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cliente_edad = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cliente_antiguedad' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cliente_antiguedad = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cliente_antiguedad = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mrentabilidad' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mrentabilidad = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mrentabilidad = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mrentabilidad_annual' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mrentabilidad_annual = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mrentabilidad_annual = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcomisiones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcomisiones = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcomisiones = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mactivos_margen' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mactivos_margen = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mactivos_margen = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mpasivos_margen' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mpasivos_margen = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mpasivos_margen = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cproductos' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cproductos = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cproductos = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'tcuentas' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND tcuentas = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND tcuentas = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ccuenta_corriente' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ccuenta_corriente = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ccuenta_corriente = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcuenta_corriente' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcuenta_corriente = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcuenta_corriente = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ccaja_ahorro' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ccaja_ahorro = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ccaja_ahorro = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcaja_ahorro' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcaja_ahorro = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcaja_ahorro = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcaja_ahorro_dolares' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcaja_ahorro_dolares = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcaja_ahorro_dolares = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcuentas_saldo' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcuentas_saldo = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcuentas_saldo = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctarjeta_debito' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctarjeta_debito = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctarjeta_debito = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctarjeta_debito_transacciones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctarjeta_debito_transacciones = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctarjeta_debito_transacciones = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mautoservicio' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mautoservicio = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mautoservicio = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctarjeta_visa' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctarjeta_visa = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctarjeta_visa = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctarjeta_visa_transacciones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctarjeta_visa_transacciones = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctarjeta_visa_transacciones = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mtarjeta_visa_consumo' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mtarjeta_visa_consumo = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mtarjeta_visa_consumo = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctarjeta_master' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctarjeta_master = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctarjeta_master = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctarjeta_master_transacciones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctarjeta_master_transacciones = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctarjeta_master_transacciones = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mtarjeta_master_consumo' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mtarjeta_master_consumo = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mtarjeta_master_consumo = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cprestamos_personales' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cprestamos_personales = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cprestamos_personales = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mprestamos_personales' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mprestamos_personales = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mprestamos_personales = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cprestamos_hipotecarios' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cprestamos_hipotecarios = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cprestamos_hipotecarios = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mprestamos_hipotecarios' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mprestamos_hipotecarios = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mprestamos_hipotecarios = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cplazo_fijo' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cplazo_fijo = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cplazo_fijo = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mplazo_fijo_pesos' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mplazo_fijo_pesos = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mplazo_fijo_pesos = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cpayroll_trx' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cpayroll_trx = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cpayroll_trx = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mpayroll' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mpayroll = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mpayroll = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ccomisiones_otras' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ccomisiones_otras = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ccomisiones_otras = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcomisiones_otras' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcomisiones_otras = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcomisiones_otras = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ccajeros_propios_descuentos' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ccajeros_propios_descuentos = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ccajeros_propios_descuentos = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mcajeros_propios_descuentos' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mcajeros_propios_descuentos = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mcajeros_propios_descuentos = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctransferencias_recibidas' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctransferencias_recibidas = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctransferencias_recibidas = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mtransferencias_recibidas' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mtransferencias_recibidas = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mtransferencias_recibidas = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctransferencias_emitidas' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctransferencias_emitidas = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctransferencias_emitidas = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'mtransferencias_emitidas' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND mtransferencias_emitidas = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND mtransferencias_emitidas = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ccallcenter_transacciones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ccallcenter_transacciones = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ccallcenter_transacciones = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'chomebanking_transacciones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND chomebanking_transacciones = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND chomebanking_transacciones = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ccajas_transacciones' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ccajas_transacciones = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ccajas_transacciones = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'cmobile_app_trx' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND cmobile_app_trx = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND cmobile_app_trx = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'ctrx_quarter' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND ctrx_quarter = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND ctrx_quarter = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Visa_status' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Visa_status = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Visa_status = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Visa_msaldototal' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Visa_msaldototal = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Visa_msaldototal = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Visa_mlimitecompra' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Visa_mlimitecompra = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Visa_mlimitecompra = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Visa_mpagominimo' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Visa_mpagominimo = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Visa_mpagominimo = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Visa_Fvencimiento' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Visa_Fvencimiento = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Visa_Fvencimiento = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Visa_Finiciomora' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Visa_Finiciomora = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Visa_Finiciomora = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Master_status' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Master_status = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Master_status = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Master_msaldototal' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Master_msaldototal = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Master_msaldototal = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Master_mlimitecompra' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Master_mlimitecompra = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Master_mlimitecompra = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Master_mpagominimo' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Master_mpagominimo = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Master_mpagominimo = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Master_Fvencimiento' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Master_Fvencimiento = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Master_Fvencimiento = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel
UNION ALL
SELECT 'Master_Finiciomora' AS "column",
  100.0 * count(*) FILTER (WHERE foto_mes = 202101 AND Master_Finiciomora = 0) / count(*) FILTER (WHERE foto_mes = 202101) AS b,
  100.0 * count(*) FILTER (WHERE foto_mes = 202107 AND Master_Finiciomora = 0) / count(*) FILTER (WHERE foto_mes = 202107) AS c
FROM panel)
SELECT nr."column", nr.b AS null_base, nr.c AS null_cur, abs(nr.c - nr.b) AS d_null,
  zr.b AS zero_base, zr.c AS zero_cur, abs(zr.c - zr.b) AS d_zero, p.psi, p.empty_bins,
  row_number() OVER (ORDER BY p.psi DESC NULLS LAST, nr."column")::INT AS rank
FROM nr JOIN zr USING ("column") LEFT JOIN (SELECT * FROM psi WHERE foto_mes = 202107) p USING ("column")
