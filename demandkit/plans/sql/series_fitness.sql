WITH w AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, sum(coalesce(units_sold, 0)) AS units_sold, count(*) AS rows
  FROM demand_long WHERE week_date < DATE '2022-06-01'
  GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date)
SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, CAST(count(*) AS INTEGER) AS n, CAST(count(*) FILTER (WHERE units_sold = 0) AS INTEGER) AS zeros,
  CASE WHEN count(*) < 20 THEN 'too_short' WHEN min(units_sold) = max(units_sold) THEN 'constant'
       WHEN count(*) < 104 THEN 'no_full_season' ELSE 'ok' END AS status
FROM w GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner
