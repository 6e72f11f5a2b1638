WITH w AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, sum(coalesce(units_sold, 0)) AS units_sold, count(*) AS rows
  FROM demand_long WHERE week_date < DATE '2022-06-01'
  GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date),
p AS (SELECT partner, material_id, week_date, count(*) AS promo_rows, max(discount_pct) AS max_discount FROM promo_weeks GROUP BY ALL)
SELECT w.package_size_name, w.material_id, w.brand, w.prod_category, w.corporate_entity, w.banner, w.regional, w.partner, w.week_date,
  CASE WHEN p.promo_rows IS NULL THEN 0 ELSE 1 END AS on_promo, coalesce(p.promo_rows, 0) AS promo_rows, p.max_discount
FROM w LEFT JOIN p ON w.partner = p.partner AND w.material_id = p.material_id AND w.week_date = p.week_date
