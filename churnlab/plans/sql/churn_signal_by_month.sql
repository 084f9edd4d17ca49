WITH clean AS (SELECT numero_de_cliente, foto_mes, active_quarter, cliente_vip, internet, cliente_edad, cliente_antiguedad, CASE WHEN isnan(mrentabilidad) THEN NULL ELSE mrentabilidad END AS mrentabilidad, CASE WHEN isnan(mrentabilidad_annual) THEN NULL ELSE mrentabilidad_annual END AS mrentabilidad_annual, CASE WHEN isnan(mcomisiones) THEN NULL ELSE mcomisiones END AS mcomisiones, CASE WHEN isnan(mactivos_margen) THEN NULL ELSE mactivos_margen END AS mactivos_margen, CASE WHEN isnan(mpasivos_margen) THEN NULL ELSE mpasivos_margen END AS mpasivos_margen, cproductos, tcuentas, ccuenta_corriente, CASE WHEN isnan(mcuenta_corriente) THEN NULL ELSE mcuenta_corriente END AS mcuenta_corriente, ccaja_ahorro, CASE WHEN isnan(mcaja_ahorro) THEN NULL ELSE mcaja_ahorro END AS mcaja_ahorro, CASE WHEN isnan(mcaja_ahorro_dolares) THEN NULL ELSE mcaja_ahorro_dolares END AS mcaja_ahorro_dolares, CASE WHEN isnan(mcuentas_saldo) THEN NULL ELSE mcuentas_saldo END AS mcuentas_saldo, ctarjeta_debito, ctarjeta_debito_transacciones, CASE WHEN isnan(mautoservicio) THEN NULL ELSE mautoservicio END AS mautoservicio, ctarjeta_visa, ctarjeta_visa_transacciones, CASE WHEN isnan(mtarjeta_visa_consumo) THEN NULL ELSE mtarjeta_visa_consumo END AS mtarjeta_visa_consumo, ctarjeta_master, ctarjeta_master_transacciones, CASE WHEN isnan(mtarjeta_master_consumo) THEN NULL ELSE mtarjeta_master_consumo END AS mtarjeta_master_consumo, cprestamos_personales, CASE WHEN isnan(mprestamos_personales) THEN NULL ELSE mprestamos_personales END AS mprestamos_personales, cprestamos_hipotecarios, CASE WHEN isnan(mprestamos_hipotecarios) THEN NULL ELSE mprestamos_hipotecarios END AS mprestamos_hipotecarios, cplazo_fijo, CASE WHEN isnan(mplazo_fijo_pesos) THEN NULL ELSE mplazo_fijo_pesos END AS mplazo_fijo_pesos, cpayroll_trx, CASE WHEN isnan(mpayroll) THEN NULL ELSE mpayroll END AS mpayroll, ccomisiones_otras, CASE WHEN isnan(mcomisiones_otras) THEN NULL ELSE mcomisiones_otras END AS mcomisiones_otras, ccajeros_propios_descuentos, CASE WHEN isnan(mcajeros_propios_descuentos) THEN NULL ELSE mcajeros_propios_descuentos END AS mcajeros_propios_descuentos, ctransferencias_recibidas, CASE WHEN isnan(mtransferencias_recibidas) THEN NULL ELSE mtransferencias_recibidas END AS mtransferencias_recibidas, ctransferencias_emitidas, CASE WHEN isnan(mtransferencias_emitidas) THEN NULL ELSE mtransferencias_emitidas END AS mtransferencias_emitidas, ccallcenter_transacciones, chomebanking_transacciones, ccajas_transacciones, cmobile_app_trx, ctrx_quarter, Visa_status, CASE WHEN isnan(Visa_msaldototal) THEN NULL ELSE Visa_msaldototal END AS Visa_msaldototal, CASE WHEN isnan(Visa_mlimitecompra) THEN NULL ELSE Visa_mlimitecompra END AS Visa_mlimitecompra, CASE WHEN isnan(Visa_mpagominimo) THEN NULL ELSE Visa_mpagominimo END AS Visa_mpagominimo, Visa_Fvencimiento, Visa_Finiciomora, Master_status, CASE WHEN isnan(Master_msaldototal) THEN NULL ELSE Master_msaldototal END AS Master_msaldototal, CASE WHEN isnan(Master_mlimitecompra) THEN NULL ELSE Master_mlimitecompra END AS Master_mlimitecompra, CASE WHEN isnan(Master_mpagominimo) THEN NULL ELSE Master_mpagominimo END AS Master_mpagominimo, Master_Fvencimiento, Master_Finiciomora FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY active_quarter ASC NULLS FIRST, cliente_vip ASC NULLS FIRST, internet ASC NULLS FIRST, cliente_edad ASC NULLS FIRST, cliente_antiguedad ASC NULLS FIRST, mrentabilidad ASC NULLS FIRST, mrentabilidad_annual ASC NULLS FIRST, mcomisiones ASC NULLS FIRST, mactivos_margen ASC NULLS FIRST, mpasivos_margen ASC NULLS FIRST, cproductos ASC NULLS FIRST, tcuentas ASC NULLS FIRST, ccuenta_corriente ASC NULLS FIRST, mcuenta_corriente ASC NULLS FIRST, ccaja_ahorro ASC NULLS FIRST, mcaja_ahorro ASC NULLS FIRST, mcaja_ahorro_dolares ASC NULLS FIRST, mcuentas_saldo ASC NULLS FIRST, ctarjeta_debito ASC NULLS FIRST, ctarjeta_debito_transacciones ASC NULLS FIRST, mautoservicio ASC NULLS FIRST, ctarjeta_visa ASC NULLS FIRST, ctarjeta_visa_transacciones ASC NULLS FIRST, mtarjeta_visa_consumo ASC NULLS FIRST, ctarjeta_master ASC NULLS FIRST, ctarjeta_master_transacciones ASC NULLS FIRST, mtarjeta_master_consumo ASC NULLS FIRST, cprestamos_personales ASC NULLS FIRST, mprestamos_personales ASC NULLS FIRST, cprestamos_hipotecarios ASC NULLS FIRST, mprestamos_hipotecarios ASC NULLS FIRST, cplazo_fijo ASC NULLS FIRST, mplazo_fijo_pesos ASC NULLS FIRST, cpayroll_trx ASC NULLS FIRST, mpayroll ASC NULLS FIRST, ccomisiones_otras ASC NULLS FIRST, mcomisiones_otras ASC NULLS FIRST, ccajeros_propios_descuentos ASC NULLS FIRST, mcajeros_propios_descuentos ASC NULLS FIRST, ctransferencias_recibidas ASC NULLS FIRST, mtransferencias_recibidas ASC NULLS FIRST, ctransferencias_emitidas ASC NULLS FIRST, mtransferencias_emitidas ASC NULLS FIRST, ccallcenter_transacciones ASC NULLS FIRST, chomebanking_transacciones ASC NULLS FIRST, ccajas_transacciones ASC NULLS FIRST, cmobile_app_trx ASC NULLS FIRST, ctrx_quarter ASC NULLS FIRST, Visa_status ASC NULLS FIRST, Visa_msaldototal ASC NULLS FIRST, Visa_mlimitecompra ASC NULLS FIRST, Visa_mpagominimo ASC NULLS FIRST, Visa_Fvencimiento ASC NULLS FIRST, Visa_Finiciomora ASC NULLS FIRST, Master_status ASC NULLS FIRST, Master_msaldototal ASC NULLS FIRST, Master_mlimitecompra ASC NULLS FIRST, Master_mpagominimo ASC NULLS FIRST, Master_Fvencimiento ASC NULLS FIRST, Master_Finiciomora ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1),
long AS (
  SELECT numero_de_cliente, foto_mes, "column", value FROM (SELECT numero_de_cliente, foto_mes, active_quarter::DOUBLE AS active_quarter, cliente_vip::DOUBLE AS cliente_vip, internet::DOUBLE AS internet, cliente_edad::DOUBLE AS cliente_edad, cliente_antiguedad::DOUBLE AS cliente_antiguedad, mrentabilidad::DOUBLE AS mrentabilidad, mrentabilidad_annual::DOUBLE AS mrentabilidad_annual, mcomisiones::DOUBLE AS mcomisiones, mactivos_margen::DOUBLE AS mactivos_margen, mpasivos_margen::DOUBLE AS mpasivos_margen, cproductos::DOUBLE AS cproductos, tcuentas::DOUBLE AS tcuentas, ccuenta_corriente::DOUBLE AS ccuenta_corriente, mcuenta_corriente::DOUBLE AS mcuenta_corriente, ccaja_ahorro::DOUBLE AS ccaja_ahorro, mcaja_ahorro::DOUBLE AS mcaja_ahorro, mcaja_ahorro_dolares::DOUBLE AS mcaja_ahorro_dolares, mcuentas_saldo::DOUBLE AS mcuentas_saldo, ctarjeta_debito::DOUBLE AS ctarjeta_debito, ctarjeta_debito_transacciones::DOUBLE AS ctarjeta_debito_transacciones, mautoservicio::DOUBLE AS mautoservicio, ctarjeta_visa::DOUBLE AS ctarjeta_visa, ctarjeta_visa_transacciones::DOUBLE AS ctarjeta_visa_transacciones, mtarjeta_visa_consumo::DOUBLE AS mtarjeta_visa_consumo, ctarjeta_master::DOUBLE AS ctarjeta_master, ctarjeta_master_transacciones::DOUBLE AS ctarjeta_master_transacciones, mtarjeta_master_consumo::DOUBLE AS mtarjeta_master_consumo, cprestamos_personales::DOUBLE AS cprestamos_personales, mprestamos_personales::DOUBLE AS mprestamos_personales, cprestamos_hipotecarios::DOUBLE AS cprestamos_hipotecarios, mprestamos_hipotecarios::DOUBLE AS mprestamos_hipotecarios, cplazo_fijo::DOUBLE AS cplazo_fijo, mplazo_fijo_pesos::DOUBLE AS mplazo_fijo_pesos, cpayroll_trx::DOUBLE AS cpayroll_trx, mpayroll::DOUBLE AS mpayroll, ccomisiones_otras::DOUBLE AS ccomisiones_otras, mcomisiones_otras::DOUBLE AS mcomisiones_otras, ccajeros_propios_descuentos::DOUBLE AS ccajeros_propios_descuentos, mcajeros_propios_descuentos::DOUBLE AS mcajeros_propios_descuentos, ctransferencias_recibidas::DOUBLE AS ctransferencias_recibidas, mtransferencias_recibidas::DOUBLE AS mtransferencias_recibidas, ctransferencias_emitidas::DOUBLE AS ctransferencias_emitidas, mtransferencias_emitidas::DOUBLE AS mtransferencias_emitidas, ccallcenter_transacciones::DOUBLE AS ccallcenter_transacciones, chomebanking_transacciones::DOUBLE AS chomebanking_transacciones, ccajas_transacciones::DOUBLE AS ccajas_transacciones, cmobile_app_trx::DOUBLE AS cmobile_app_trx, ctrx_quarter::DOUBLE AS ctrx_quarter, Visa_status::DOUBLE AS Visa_status, Visa_msaldototal::DOUBLE AS Visa_msaldototal, Visa_mlimitecompra::DOUBLE AS Visa_mlimitecompra, Visa_mpagominimo::DOUBLE AS Visa_mpagominimo, Visa_Fvencimiento::DOUBLE AS Visa_Fvencimiento, Visa_Finiciomora::DOUBLE AS Visa_Finiciomora, Master_status::DOUBLE AS Master_status, Master_msaldototal::DOUBLE AS Master_msaldototal, Master_mlimitecompra::DOUBLE AS Master_mlimitecompra, Master_mpagominimo::DOUBLE AS Master_mpagominimo, Master_Fvencimiento::DOUBLE AS Master_Fvencimiento, Master_Finiciomora::DOUBLE AS Master_Finiciomora FROM panel)
  UNPIVOT INCLUDE NULLS (value FOR "column" IN (active_quarter, cliente_vip, internet, cliente_edad, cliente_antiguedad, mrentabilidad, mrentabilidad_annual, mcomisiones, mactivos_margen, mpasivos_margen, cproductos, tcuentas, ccuenta_corriente, mcuenta_corriente, ccaja_ahorro, mcaja_ahorro, mcaja_ahorro_dolares, mcuentas_saldo, ctarjeta_debito, ctarjeta_debito_transacciones, mautoservicio, ctarjeta_visa, ctarjeta_visa_transacciones, mtarjeta_visa_consumo, ctarjeta_master, ctarjeta_master_transacciones, mtarjeta_master_consumo, cprestamos_personales, mprestamos_personales, cprestamos_hipotecarios, mprestamos_hipotecarios, cplazo_fijo, mplazo_fijo_pesos, cpayroll_trx, mpayroll, ccomisiones_otras, mcomisiones_otras, ccajeros_propios_descuentos, mcajeros_propios_descuentos, ctransferencias_recibidas, mtransferencias_recibidas, ctransferencias_emitidas, mtransferencias_emitidas, ccallcenter_transacciones, chomebanking_transacciones, ccajas_transacciones, cmobile_app_trx, ctrx_quarter, Visa_status, Visa_msaldototal, Visa_mlimitecompra, Visa_mpagominimo, Visa_Fvencimiento, Visa_Finiciomora, Master_status, Master_msaldototal, Master_mlimitecompra, Master_mpagominimo, Master_Fvencimiento, Master_Finiciomora))),
keys AS (SELECT DISTINCT numero_de_cliente, foto_mes FROM snapshots),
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
months AS (SELECT DISTINCT foto_mes FROM labels WHERE clase_ternaria = 'CONTINUA'),
known AS (
  SELECT "column", foto_mes, value,
    (value IS NOT NULL AND clase_ternaria IN ('BAJA+1', 'BAJA+2'))::INT AS churn,
    (value IS NOT NULL AND clase_ternaria = 'CONTINUA')::INT AS stay
  FROM long JOIN labels USING (numero_de_cliente, foto_mes) JOIN months USING (foto_mes)
  WHERE clase_ternaria IS NOT NULL),
ranked AS (
  SELECT *, sum(stay) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    - sum(stay) OVER (PARTITION BY "column", foto_mes, value) / 2 AS beaten
  FROM known WINDOW w AS (PARTITION BY "column", foto_mes ORDER BY value NULLS FIRST))
SELECT "column", foto_mes, sum(churn)::BIGINT AS n_churn, sum(stay)::BIGINT AS n_stay,
  CASE WHEN sum(churn) > 0 AND sum(stay) > 0 THEN sum(churn * beaten) / (sum(churn) * sum(stay)) END AS auc
FROM ranked GROUP BY ALL
