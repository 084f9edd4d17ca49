WITH clean AS (SELECT numero_de_cliente, foto_mes, Visa_Fvencimiento, Visa_Finiciomora, Master_Fvencimiento, Master_Finiciomora FROM snapshots),
panel AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero_de_cliente, foto_mes ORDER BY Visa_Fvencimiento ASC NULLS FIRST, Visa_Finiciomora ASC NULLS FIRST, Master_Fvencimiento ASC NULLS FIRST, Master_Finiciomora ASC NULLS FIRST) AS dup
    FROM clean) WHERE dup = 1)
SELECT numero_de_cliente, foto_mes, coalesce(Visa_Fvencimiento, -999)::INT AS Visa_Fvencimiento, coalesce(Visa_Finiciomora, -999)::INT AS Visa_Finiciomora, coalesce(Master_Fvencimiento, -999)::INT AS Master_Fvencimiento, coalesce(Master_Finiciomora, -999)::INT AS Master_Finiciomora FROM panel
