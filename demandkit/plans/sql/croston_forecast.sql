-- Croston (alpha 0.1) smoothed non-zero demand size and interval per series, with Croston and SBA forecasts for six weeks.
WITH w AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date,
    CAST(sum(coalesce(units_sold, 0)) AS DOUBLE) AS x
  FROM demand_long WHERE week_date < DATE '2022-06-01'
  GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date),
p AS (SELECT *, row_number() OVER s - 1 AS pos, max(week_date) OVER k AS last_week FROM w
  WINDOW k AS (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner),
         s AS (k ORDER BY week_date)),
d AS (SELECT *, row_number() OVER s AS j, count(*) OVER k AS n_dem, pos - coalesce(lag(pos) OVER s, -1) AS q FROM p WHERE x <> 0
  WINDOW k AS (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner),
         s AS (k ORDER BY pos)),
z AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner,
    sum(CASE WHEN j = 1 THEN pow(0.9, n_dem - 1) ELSE 0.1 * pow(0.9, n_dem - j) END * x) AS demand_size,
    sum(CASE WHEN j = 1 THEN pow(0.9, n_dem - 1) ELSE 0.1 * pow(0.9, n_dem - j) END * q) AS demand_interval,
    CAST(max(n_dem) AS INTEGER) AS demands, max(last_week) AS last_week
  FROM d GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner)
SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner,
  CAST(step AS INTEGER) AS step, CAST(last_week + CAST(7 * step AS INTEGER) AS DATE) AS week_date, demands, demand_size, demand_interval,
  demand_size / demand_interval AS forecast, 0.95 * demand_size / demand_interval AS forecast_sba
FROM z, range(1, 7) AS t(step)
