SELECT DISTINCT numero_de_cliente, foto_mes, ('0x' || substr(md5('537919|' || 'undersample' || '|' || numero_de_cliente::VARCHAR || '|' || foto_mes::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 AS u FROM snapshots
