-- Gaussian kernel density of units per material on 50 even points from min to max, Scott bandwidth s * n^(-1/5).
WITH r AS (SELECT material_id, CAST(units_sold AS DOUBLE) AS x FROM demand_long WHERE material_id IS NOT NULL AND units_sold IS NOT NULL),
s AS (SELECT material_id, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx FROM r GROUP BY material_id
  HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT material_id, n, sd * pow(n, -0.2) AS h, j AS point,
    CASE WHEN j = 49 THEN mx ELSE mn + j * ((mx - mn) / 49) END AS xg
  FROM s, range(50) AS t(j))
SELECT g.material_id, CAST(g.point AS INTEGER) AS point, g.xg AS x,
  sum(exp(-0.5 * ((g.xg - r.x) / g.h) * ((g.xg - r.x) / g.h)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN r USING (material_id)
GROUP BY g.material_id, g.point, g.xg, g.n, g.h
