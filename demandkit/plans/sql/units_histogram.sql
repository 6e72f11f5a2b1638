WITH v AS (SELECT material_id, units_sold AS x FROM demand_long WHERE material_id IS NOT NULL AND units_sold IS NOT NULL),
b AS (SELECT material_id, min(x) AS lo, max(x) AS hi FROM v GROUP BY material_id),
c AS (SELECT v.material_id, CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((v.x - b.lo) * 10 / (b.hi - b.lo)) AS INTEGER) + 1, 10) END AS bin, count(*) AS rows
      FROM v JOIN b USING (material_id) GROUP BY ALL),
g AS (SELECT material_id, lo, hi, unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 11) END) AS bin FROM b)
SELECT g.material_id, CAST(g.bin AS INTEGER) AS bin,
  CAST(g.lo AS DOUBLE) + (g.bin - 1) * (CAST(g.hi AS DOUBLE) - CAST(g.lo AS DOUBLE)) / 10 AS lower,
  CASE WHEN g.bin = 10 THEN CAST(g.hi AS DOUBLE) ELSE CAST(g.lo AS DOUBLE) + g.bin * (CAST(g.hi AS DOUBLE) - CAST(g.lo AS DOUBLE)) / 10 END AS upper,
  coalesce(c.rows, 0) AS rows
FROM g LEFT JOIN c ON g.material_id = c.material_id AND g.bin = c.bin
