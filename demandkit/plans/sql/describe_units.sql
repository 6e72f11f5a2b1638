WITH w AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, sum(coalesce(units_sold, 0)) AS units_sold, count(*) AS rows
  FROM demand_long WHERE week_date < DATE '2022-06-01'
  GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date)
SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, count(*) AS count, avg(CAST(units_sold AS DOUBLE)) AS mean, stddev_samp(CAST(units_sold AS DOUBLE)) AS stddev,
  min(CAST(units_sold AS DOUBLE)) AS min, quantile_cont(CAST(units_sold AS DOUBLE), 0.25) AS q1,
  quantile_cont(CAST(units_sold AS DOUBLE), 0.5) AS median, quantile_cont(CAST(units_sold AS DOUBLE), 0.75) AS q3,
  max(CAST(units_sold AS DOUBLE)) AS max
FROM w GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner
