WITH w AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, sum(coalesce(units_sold, 0)) AS units_sold, count(*) AS rows
  FROM demand_long WHERE week_date < DATE '2022-06-01'
  GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date)
SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, units_sold,
  CAST(round((coalesce(lag(units_sold) OVER s, units_sold) + coalesce(lead(units_sold) OVER s, units_sold)) / 2, 4) AS DOUBLE) AS moving_average
FROM w WINDOW s AS (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner ORDER BY week_date)
