WITH clean AS (SELECT numero_de_cliente, foto_mes, active_quarter, cliente_vip, internet, cliente_edad, cliente_antiguedad, CASE WHEN isnan(mrentabilidad) THEN NULL ELSE mrentabilidad END AS mrentabilidad, CASE WHEN isnan(mrentabilidad_annual) THEN NULL ELSE mrentabilidad_annual END AS mrentabilidad_annual, CASE WHEN isnan(mcomisiones) THEN NULL ELSE mcomisiones END AS mcomisiones, CASE WHEN isnan(mactivos_margen) THEN NULL ELSE mactivos_margen END AS mactivos_margen, CASE WHEN isnan(mpasivos_margen) THEN NULL ELSE mpasivos_margen END AS mpasivos_margen, cproductos, tcuentas, ccuenta_corriente, CASE WHEN isnan(mcuenta_corriente) THEN NULL ELSE mcuenta_corriente END AS mcuenta_corriente, ccaja_ahorro, CASE WHEN isnan(mcaja_ahorro) THEN NULL ELSE mcaja_ahorro END AS mcaja_ahorro, CASE WHEN isnan(mcaja_ahorro_dolares) THEN NULL ELSE mcaja_ahorro_dolares END AS mcaja_ahorro_dolares, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo, ctarjeta_debito, ctarjeta_debito_transacciones, CASE WHEN isnan(mautoservicio) THEN NULL ELSE mautoservicio END AS mautoservicio, ctarjeta_visa, ctarjeta_visa_transacciones, CASE WHEN isnan(mtarjeta_visa_consumo) THEN NULL ELSE mtarjeta_visa_consumo END AS mtarjeta_visa_consumo, ctarjeta_master, ctarjeta_master_transacciones, CASE WHEN isnan(mtarjeta_master_consumo) THEN NULL ELSE mtarjeta_master_consumo END AS mtarjeta_master_consumo, cprestamos_personales, CASE WHEN isnan(mprestamos_personales) THEN NULL ELSE mprestamos_personales END AS mprestamos_personales, cprestamos_hipotecarios, CASE WHEN isnan(mprestamos_hipotecarios) THEN NULL ELSE mprestamos_hipotecarios END AS mprestamos_hipotecarios, cplazo_fijo, CASE WHEN isnan(mplazo_fijo_pesos) THEN NULL ELSE mplazo_fijo_pesos END AS mplazo_fijo_pesos, cpayroll_trx, CASE WHEN isnan(mpayroll) THEN NULL ELSE mpayroll END AS mpayroll, ccomisiones_otras, CASE WHEN isnan(mcomisiones_otras) THEN NULL ELSE mcomisiones_otras END AS mcomisiones_otras, ccajeros_propios_descuentos, CASE WHEN isnan(mcajeros_propios_descuentos) THEN NULL ELSE mcajeros_propios_descuentos END AS mcajeros_propios_descuentos, ctransferencias_recibidas, CASE WHEN isnan(mtransferencias_recibidas) THEN NULL ELSE mtransferencias_recibidas END AS mtransferencias_recibidas, ctransferencias_emitidas, CASE WHEN isnan(mtransferencias_emitidas) THEN NULL ELSE mtransferencias_emitidas END AS mtransferencias_emitidas, ccallcenter_transacciones, chomebanking_transacciones, ccajas_transacciones, cmobile_app_trx, ctrx_quarter, Visa_status, CASE WHEN isnan(Visa_msaldototal) THEN NULL ELSE Visa_msaldototal END AS Visa_msaldototal, CASE WHEN isnan(Visa_mlimitecompra) THEN NULL ELSE Visa_mlimitecompra END AS Visa_mlimitecompra, CASE WHEN isnan(Visa_mpagominimo) THEN NULL ELSE Visa_mpagominimo END AS Visa_mpagominimo, Visa_Fvencimiento, Visa_Finiciomora, Master_status, CASE WHEN isnan(Master_msaldototal) THEN NULL ELSE Master_msaldototal END AS Master_msaldototal, CASE WHEN isnan(Master_mlimitecompra) THEN NULL ELSE Master_mlimitecompra END AS Master_mlimitecompra, CASE WHEN isnan(Master_mpagominimo) THEN NULL ELSE Master_mpagominimo END AS Master_mpagominimo, Master_Fvencimiento, Master_Finiciomora FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY active_quarter ASC NULLS FIRST, cliente_vip ASC NULLS FIRST, internet ASC NULLS FIRST, cliente_edad ASC NULLS FIRST, cliente_antiguedad ASC NULLS FIRST, mrentabilidad ASC NULLS FIRST, mrentabilidad_annual ASC NULLS FIRST, mcomisiones ASC NULLS FIRST, mactivos_margen ASC NULLS FIRST, mpasivos_margen ASC NULLS FIRST, cproductos ASC NULLS FIRST, tcuentas ASC NULLS FIRST, ccuenta_corriente ASC NULLS FIRST, mcuenta_corriente ASC NULLS FIRST, ccaja_ahorro ASC NULLS FIRST, mcaja_ahorro ASC NULLS FIRST, mcaja_ahorro_dolares ASC NULLS FIRST, mcuentas_saldo ASC NULLS FIRST, ctarjeta_debito ASC NULLS FIRST, ctarjeta_debito_transacciones ASC NULLS FIRST, mautoservicio ASC NULLS FIRST, ctarjeta_visa ASC NULLS FIRST, ctarjeta_visa_transacciones ASC NULLS FIRST, mtarjeta_visa_consumo ASC NULLS FIRST, ctarjeta_master ASC NULLS FIRST, ctarjeta_master_transacciones ASC NULLS FIRST, mtarjeta_master_consumo ASC NULLS FIRST, cprestamos_personales ASC NULLS FIRST, mprestamos_personales ASC NULLS FIRST, cprestamos_hipotecarios ASC NULLS FIRST, mprestamos_hipotecarios ASC NULLS FIRST, cplazo_fijo ASC NULLS FIRST, mplazo_fijo_pesos ASC NULLS FIRST, cpayroll_trx ASC NULLS FIRST, mpayroll ASC NULLS FIRST, ccomisiones_otras ASC NULLS FIRST, mcomisiones_otras ASC NULLS FIRST, ccajeros_propios_descuentos ASC NULLS FIRST, mcajeros_propios_descuentos ASC NULLS FIRST, ctransferencias_recibidas ASC NULLS FIRST, mtransferencias_recibidas ASC NULLS FIRST, ctransferencias_emitidas ASC NULLS FIRST, mtransferencias_emitidas ASC NULLS FIRST, ccallcenter_transacciones ASC NULLS FIRST, chomebanking_transacciones ASC NULLS FIRST, ccajas_transacciones ASC NULLS FIRST, cmobile_app_trx ASC NULLS FIRST, ctrx_quarter ASC NULLS FIRST, Visa_status ASC NULLS FIRST, Visa_msaldototal ASC NULLS FIRST, Visa_mlimitecompra ASC NULLS FIRST, Visa_mpagominimo ASC NULLS FIRST, Visa_Fvencimiento ASC NULLS FIRST, Visa_Finiciomora ASC NULLS FIRST, Master_status ASC NULLS FIRST, Master_msaldototal ASC NULLS FIRST, Master_mlimitecompra ASC NULLS FIRST, Master_mpagominimo ASC NULLS FIRST, Master_Fvencimiento ASC NULLS FIRST, Master_Finiciomora ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1)
SELECT foto_mes, 'active_quarter' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE active_quarter = 0) = count(*)
UNION ALL
SELECT foto_mes, 'cliente_vip' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE cliente_vip = 0) = count(*)
UNION ALL
SELECT foto_mes, 'internet' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE internet = 0) = count(*)
UNION ALL
SELECT foto_mes, 'cliente_edad' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE cliente_edad = 0) = count(*)
UNION ALL
SELECT foto_mes, 'cliente_antiguedad' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE cliente_antiguedad = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mrentabilidad' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mrentabilidad = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mrentabilidad_annual' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mrentabilidad_annual = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mcomisiones' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mcomisiones = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mactivos_margen' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mactivos_margen = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mpasivos_margen' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mpasivos_margen = 0) = count(*)
UNION ALL
SELECT foto_mes, 'cproductos' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE cproductos = 0) = count(*)
UNION ALL
SELECT foto_mes, 'tcuentas' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE tcuentas = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ccuenta_corriente' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ccuenta_corriente = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mcuenta_corriente' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mcuenta_corriente = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ccaja_ahorro' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ccaja_ahorro = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mcaja_ahorro' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mcaja_ahorro = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mcaja_ahorro_dolares' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mcaja_ahorro_dolares = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mcuentas_saldo' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mcuentas_saldo = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ctarjeta_debito' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ctarjeta_debito = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ctarjeta_debito_transacciones' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ctarjeta_debito_transacciones = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mautoservicio' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mautoservicio = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ctarjeta_visa' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ctarjeta_visa = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ctarjeta_visa_transacciones' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ctarjeta_visa_transacciones = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mtarjeta_visa_consumo' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mtarjeta_visa_consumo = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ctarjeta_master' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ctarjeta_master = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ctarjeta_master_transacciones' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ctarjeta_master_transacciones = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mtarjeta_master_consumo' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mtarjeta_master_consumo = 0) = count(*)
UNION ALL
SELECT foto_mes, 'cprestamos_personales' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE cprestamos_personales = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mprestamos_personales' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mprestamos_personales = 0) = count(*)
UNION ALL
SELECT foto_mes, 'cprestamos_hipotecarios' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE cprestamos_hipotecarios = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mprestamos_hipotecarios' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mprestamos_hipotecarios = 0) = count(*)
UNION ALL
SELECT foto_mes, 'cplazo_fijo' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE cplazo_fijo = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mplazo_fijo_pesos' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mplazo_fijo_pesos = 0) = count(*)
UNION ALL
SELECT foto_mes, 'cpayroll_trx' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE cpayroll_trx = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mpayroll' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mpayroll = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ccomisiones_otras' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ccomisiones_otras = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mcomisiones_otras' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mcomisiones_otras = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ccajeros_propios_descuentos' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ccajeros_propios_descuentos = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mcajeros_propios_descuentos' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mcajeros_propios_descuentos = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ctransferencias_recibidas' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ctransferencias_recibidas = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mtransferencias_recibidas' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mtransferencias_recibidas = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ctransferencias_emitidas' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ctransferencias_emitidas = 0) = count(*)
UNION ALL
SELECT foto_mes, 'mtransferencias_emitidas' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE mtransferencias_emitidas = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ccallcenter_transacciones' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ccallcenter_transacciones = 0) = count(*)
UNION ALL
SELECT foto_mes, 'chomebanking_transacciones' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE chomebanking_transacciones = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ccajas_transacciones' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ccajas_transacciones = 0) = count(*)
UNION ALL
SELECT foto_mes, 'cmobile_app_trx' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE cmobile_app_trx = 0) = count(*)
UNION ALL
SELECT foto_mes, 'ctrx_quarter' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE ctrx_quarter = 0) = count(*)
UNION ALL
SELECT foto_mes, 'Visa_status' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE Visa_status = 0) = count(*)
UNION ALL
SELECT foto_mes, 'Visa_msaldototal' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE Visa_msaldototal = 0) = count(*)
UNION ALL
SELECT foto_mes, 'Visa_mlimitecompra' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE Visa_mlimitecompra = 0) = count(*)
UNION ALL
SELECT foto_mes, 'Visa_mpagominimo' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE Visa_mpagominimo = 0) = count(*)
UNION ALL
SELECT foto_mes, 'Visa_Fvencimiento' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE Visa_Fvencimiento = 0) = count(*)
UNION ALL
SELECT foto_mes, 'Visa_Finiciomora' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE Visa_Finiciomora = 0) = count(*)
UNION ALL
SELECT foto_mes, 'Master_status' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE Master_status = 0) = count(*)
UNION ALL
SELECT foto_mes, 'Master_msaldototal' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE Master_msaldototal = 0) = count(*)
UNION ALL
SELECT foto_mes, 'Master_mlimitecompra' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE Master_mlimitecompra = 0) = count(*)
UNION ALL
SELECT foto_mes, 'Master_mpagominimo' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE Master_mpagominimo = 0) = count(*)
UNION ALL
SELECT foto_mes, 'Master_Fvencimiento' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE Master_Fvencimiento = 0) = count(*)
UNION ALL
SELECT foto_mes, 'Master_Finiciomora' AS column, count(*) AS n_rows FROM panel GROUP BY foto_mes HAVING count(*) FILTER (WHERE Master_Finiciomora = 0) = count(*)
