WITH split AS (
  SELECT DISTINCT file_id, received, line_no,
         string_split(line, CASE WHEN file_name LIKE '%.tsv' THEN chr(9) ELSE ',' END) AS cells
  FROM snapshot_files
), headers AS (
  SELECT file_id, cells AS names FROM split WHERE line_no = 1
), lines AS (
  SELECT file_id, received, line_no, cells, names
  FROM split JOIN headers USING (file_id)
  WHERE line_no > 1 AND len(cells) = len(names)
), sent AS (
  SELECT file_id, received, line_no,
         TRY_CAST(cells[list_position(names, 'numero_de_cliente')] AS BIGINT) AS numero_de_cliente,
         TRY_CAST(cells[list_position(names, 'foto_mes')] AS INTEGER) AS foto_mes,
         TRY_CAST(cells[list_position(names, 'cliente_antiguedad')] AS INTEGER) AS cliente_antiguedad,
         TRY_CAST(cells[list_position(names, 'ctrx_quarter')] AS INTEGER) AS ctrx_quarter,
         TRY_CAST(cells[list_position(names, 'mcuentas_saldo')] AS DOUBLE) AS mcuentas_saldo,
         TRY_CAST(cells[list_position(names, 'mpayroll')] AS DOUBLE) AS mpayroll
  FROM lines
), newest AS (
  SELECT numero_de_cliente, foto_mes, file_id, cliente_antiguedad, ctrx_quarter, mcuentas_saldo, mpayroll
  FROM sent
  WHERE numero_de_cliente IS NOT NULL AND foto_mes IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY numero_de_cliente, foto_mes ORDER BY received DESC, file_id DESC, line_no DESC) = 1
), panel AS (
  SELECT numero_de_cliente, foto_mes, NULL::BIGINT AS file_id,
         cliente_antiguedad, ctrx_quarter, mcuentas_saldo, mpayroll
  FROM snapshots ANTI JOIN newest USING (numero_de_cliente, foto_mes)
  QUALIFY row_number() OVER (
    PARTITION BY numero_de_cliente, foto_mes
    ORDER BY cliente_antiguedad NULLS FIRST, ctrx_quarter NULLS FIRST,
             mcuentas_saldo NULLS FIRST, mpayroll NULLS FIRST) = 1
  UNION ALL
  SELECT * FROM newest
), months AS (
  SELECT *, foto_mes // 100 * 12 + foto_mes % 100 AS o FROM panel
), following AS (
  SELECT *, lead(o, 1) OVER w AS p1, lead(o, 2) OVER w AS p2, max(o) OVER () AS last
  FROM months WINDOW w AS (PARTITION BY numero_de_cliente ORDER BY o)
), labelled AS (
  SELECT numero_de_cliente, foto_mes, file_id, cliente_antiguedad, ctrx_quarter, mcuentas_saldo, mpayroll,
         CASE WHEN o < last AND (p1 IS NULL OR p1 > o + 1) THEN 'BAJA+1'
              WHEN o < last - 1 AND p1 = o + 1 AND (p2 IS NULL OR p2 > o + 2) THEN 'BAJA+2'
              WHEN o < last - 1 THEN 'CONTINUA' END AS clase_ternaria
  FROM following
), once AS (
  SELECT numero_de_cliente, recipe, meta_modelo, avg(prob) AS prob
  FROM scores WHERE foto_mes = 202109 GROUP BY ALL
), means AS (
  SELECT numero_de_cliente, recipe, avg(prob) AS prob FROM once GROUP BY ALL
), lists AS (
  SELECT recipe AS list, numero_de_cliente, prob FROM means WHERE recipe IN ('recipe_a', 'recipe_b')
  UNION ALL
  SELECT 'blend', numero_de_cliente, (a.prob + b.prob) / 2
  FROM means a JOIN means b USING (numero_de_cliente)
  WHERE a.recipe = 'recipe_a' AND b.recipe = 'recipe_b'
), ranked AS (
  SELECT list, clase_ternaria,
         CASE WHEN clase_ternaria = 'BAJA+2' THEN 780000 ELSE -20000 END AS gain,
         row_number() OVER (PARTITION BY list ORDER BY round(prob, 12) DESC, numero_de_cliente) AS k
  FROM lists JOIN labelled USING (numero_de_cliente)
  WHERE foto_mes = 202109
), curve AS (
  SELECT *, sum(gain) OVER (PARTITION BY list ORDER BY k) AS total FROM ranked
)
SELECT list, count(*) FILTER (k <= 12000) AS contacts,
       count(*) FILTER (k <= 12000 AND clase_ternaria = 'BAJA+2') AS hits,
       sum(gain) FILTER (k <= 12000)::BIGINT AS gain,
       arg_max(k, (total, -k)) AS best_k, max(total)::BIGINT AS best_gain
FROM curve GROUP BY list
