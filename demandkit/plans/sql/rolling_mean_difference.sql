WITH w AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, sum(coalesce(units_sold, 0)) AS units_sold, count(*) AS rows
  FROM demand_long WHERE week_date < DATE '2022-06-01'
  GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date),
r AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date,
  CASE WHEN row_number() OVER s >= 12 THEN avg(CAST(units_sold AS DOUBLE)) OVER f END AS rolling_mean
  FROM w WINDOW s AS (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner ORDER BY week_date),
                f AS (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner ORDER BY week_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, rolling_mean, rolling_mean - lag(rolling_mean) OVER (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner ORDER BY week_date) AS difference
FROM r
