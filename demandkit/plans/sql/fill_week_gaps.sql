WITH w AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, sum(coalesce(units_sold, 0)) AS units_sold, count(*) AS rows
  FROM demand_long WHERE week_date < DATE '2022-06-01'
  GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date),
b AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, min(week_date) AS lo, max(week_date) AS hi FROM w GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner),
g AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_date FROM b)
SELECT g.package_size_name, g.material_id, g.brand, g.prod_category, g.corporate_entity, g.banner, g.regional, g.partner, g.week_date,
  coalesce(w.units_sold, 0) AS units_sold, w.units_sold IS NULL AS filled
FROM g LEFT JOIN w ON g.package_size_name IS NOT DISTINCT FROM w.package_size_name AND g.material_id IS NOT DISTINCT FROM w.material_id
  AND g.brand IS NOT DISTINCT FROM w.brand AND g.prod_category IS NOT DISTINCT FROM w.prod_category
  AND g.corporate_entity IS NOT DISTINCT FROM w.corporate_entity AND g.banner IS NOT DISTINCT FROM w.banner
  AND g.regional IS NOT DISTINCT FROM w.regional AND g.partner IS NOT DISTINCT FROM w.partner AND g.week_date = w.week_date
