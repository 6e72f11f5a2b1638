WITH w AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, sum(coalesce(units_sold, 0)) AS units_sold, count(*) AS rows
  FROM demand_long WHERE week_date < DATE '2022-06-01'
  GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date)
SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date,
  CAST(row_number() OVER (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner ORDER BY week_date) - 1 AS INTEGER) AS position,
  CAST(count(*) OVER (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner) AS INTEGER) AS series_rows
FROM w
