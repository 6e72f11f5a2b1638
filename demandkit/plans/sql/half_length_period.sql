WITH w AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, sum(coalesce(units_sold, 0)) AS units_sold, count(*) AS rows
  FROM demand_long WHERE week_date < DATE '2022-06-01'
  GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date), c AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, count(*) AS n FROM w GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner)
SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, n,
  CAST(CASE WHEN n % 2 = 1 AND (n // 2) % 2 = 0 THEN n // 2 WHEN n % 2 = 1 THEN n // 2 + 1 ELSE n // 2 END AS BIGINT) AS period_half,
  CAST(round(n / 3.0) AS BIGINT) AS period_third
FROM c
