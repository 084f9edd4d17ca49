SELECT DISTINCT numero_de_cliente, foto_mes, ('0x' || substr(md5('537919|' || 'canary1' || '|' || numero_de_cliente::VARCHAR || '|' || foto_mes::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 AS canarito_1, ('0x' || substr(md5('537919|' || 'canary2' || '|' || numero_de_cliente::VARCHAR || '|' || foto_mes::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 AS canarito_2, ('0x' || substr(md5('537919|' || 'canary3' || '|' || numero_de_cliente::VARCHAR || '|' || foto_mes::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 AS canarito_3, ('0x' || substr(md5('537919|' || 'canary4' || '|' || numero_de_cliente::VARCHAR || '|' || foto_mes::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 AS canarito_4, ('0x' || substr(md5('537919|' || 'canary5' || '|' || numero_de_cliente::VARCHAR || '|' || foto_mes::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 AS canarito_5 FROM snapshots
