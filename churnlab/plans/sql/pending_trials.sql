WITH g AS (
  SELECT s.semilla, c.cp, d.maxdepth, m.minsplit, greatest(1, trunc(m.minsplit * f.f))::INT AS minbucket
  FROM (SELECT unnest([100103, 200201, 300007, 400009, 500029]) AS semilla) s,
       (SELECT unnest([-1.0, -0.5, 0.0, 0.001, 0.01]) AS cp) c,
       (SELECT unnest([4, 6, 8, 10, 12, 14]) AS maxdepth) d,
       (SELECT unnest([50, 100, 200, 400, 800, 1600]) AS minsplit) m,
       (SELECT unnest([0.05, 0.1, 0.25, 0.5]) AS f) f)
SELECT * FROM g ANTI JOIN (SELECT * FROM trials WHERE ganancia_test IS NOT NULL) t
  USING (semilla, cp, maxdepth, minsplit, minbucket)
