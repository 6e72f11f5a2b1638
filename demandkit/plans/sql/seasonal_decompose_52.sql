-- Classical additive decomposition with period 52 of every weekly series of 104 or more rows.
WITH w AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date,
    CAST(sum(coalesce(units_sold, 0)) AS DOUBLE) AS x
  FROM demand_long WHERE week_date < DATE '2022-06-01'
  GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date),
p AS (SELECT *, row_number() OVER s - 1 AS i, count(*) OVER k AS n FROM w
  WINDOW k AS (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner),
         s AS (k ORDER BY week_date)),
t AS (SELECT *, CASE WHEN i >= 26 AND i <= n - 27
      THEN (sum(x) OVER (s ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING) + (lag(x, 26) OVER s + lead(x, 26) OVER s) / 2) / 52 END AS trend
  FROM p WHERE n >= 104
  WINDOW s AS (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner ORDER BY week_date)),
ph AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, i % 52 AS phase, avg(x - trend) AS pm
  FROM t GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, i % 52),
c AS (SELECT *, pm - avg(pm) OVER (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner) AS seasonal FROM ph)
SELECT t.package_size_name, t.material_id, t.brand, t.prod_category, t.corporate_entity, t.banner, t.regional, t.partner, t.week_date,
  t.x AS units_sold, t.trend, c.seasonal, t.x - t.trend - c.seasonal AS residual
FROM t JOIN c ON t.package_size_name IS NOT DISTINCT FROM c.package_size_name AND t.material_id IS NOT DISTINCT FROM c.material_id
  AND t.brand IS NOT DISTINCT FROM c.brand AND t.prod_category IS NOT DISTINCT FROM c.prod_category
  AND t.corporate_entity IS NOT DISTINCT FROM c.corporate_entity AND t.banner IS NOT DISTINCT FROM c.banner
  AND t.regional IS NOT DISTINCT FROM c.regional AND t.partner IS NOT DISTINCT FROM c.partner AND t.i % 52 = c.phase
