WITH w AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, sum(coalesce(units_sold, 0)) AS units_sold, count(*) AS rows
  FROM demand_long WHERE week_date < DATE '2022-06-01'
  GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date), r AS (SELECT *, row_number() OVER (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner ORDER BY week_date DESC) AS k FROM w)
SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, units_sold,
  CASE WHEN k <= 50 THEN 'test' WHEN k <= 170 THEN 'validation' ELSE 'train' END AS split FROM r
