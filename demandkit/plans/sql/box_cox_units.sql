WITH w AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, sum(coalesce(units_sold, 0)) AS units_sold, count(*) AS rows
  FROM demand_long WHERE week_date < DATE '2022-06-01'
  GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date)
SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, units_sold,
  CASE WHEN units_sold > 0 THEN (pow(CAST(units_sold AS DOUBLE), 0.5) - 1) / 0.5 END AS transformed FROM w
