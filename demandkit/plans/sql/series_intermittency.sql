-- Zero share, mean interval between non-zero weeks (by row position), CV² of non-zero sizes and demand class per series.
WITH w AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, sum(coalesce(units_sold, 0)) AS units_sold
  FROM demand_long WHERE week_date < DATE '2022-06-01'
  GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date),
p AS (SELECT *, CAST(units_sold AS DOUBLE) AS x,
  row_number() OVER (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner ORDER BY week_date) - 1 AS pos
  FROM w),
a AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner,
  CAST(count(*) AS INTEGER) AS weeks,
  CAST(count(*) FILTER (WHERE x = 0) AS INTEGER) AS zero_weeks,
  CAST(count(*) FILTER (WHERE x <> 0) AS INTEGER) AS nonzero_weeks,
  min(pos) FILTER (WHERE x <> 0) AS first_pos, max(pos) FILTER (WHERE x <> 0) AS last_pos,
  avg(x) FILTER (WHERE x <> 0) AS mean_size, stddev_samp(x) FILTER (WHERE x <> 0) AS sd_size
  FROM p GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner),
m AS (SELECT *, CAST(zero_weeks AS DOUBLE) / weeks AS zero_share,
  CASE WHEN nonzero_weeks >= 2 THEN CAST(last_pos - first_pos AS DOUBLE) / (nonzero_weeks - 1) END AS mean_interval,
  CASE WHEN nonzero_weeks >= 2 AND mean_size <> 0 THEN power(sd_size / mean_size, 2) END AS cv2
  FROM a)
SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, weeks, zero_weeks, nonzero_weeks, zero_share, mean_interval, cv2,
  CASE WHEN nonzero_weeks = 0 THEN 'no_demand'
       WHEN nonzero_weeks = 1 THEN 'single_demand'
       WHEN mean_interval < 1.32 THEN CASE WHEN coalesce(cv2 < 0.49, false) THEN 'smooth' ELSE 'erratic' END
       ELSE CASE WHEN coalesce(cv2 < 0.49, false) THEN 'intermittent' ELSE 'lumpy' END END AS demand_class
FROM m
