WITH loads AS (
    SELECT *, row_number() OVER (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date
                                 ORDER BY loaded_at DESC, units_sold DESC NULLS LAST) AS place
    FROM demand_long WHERE week_date < DATE '2022-06-01'
), known AS (
    SELECT *, row_number() OVER (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date
                                 ORDER BY loaded_at DESC, units_sold DESC NULLS LAST) AS place
    FROM demand_long WHERE week_date < DATE '2022-06-01' AND CAST(loaded_at AS TIMESTAMP) < TIMESTAMP '2022-06-01 00:00:00'
)
SELECT n.package_size_name, n.material_id, n.brand, n.prod_category, n.corporate_entity, n.banner, n.regional, n.partner, n.week_date,
       k.units_sold AS units_then, n.units_sold AS units_now, CASE WHEN k.week_date IS NULL THEN 'added' ELSE 'restated' END AS change
FROM (SELECT * FROM loads WHERE place = 1) n
LEFT JOIN (SELECT * FROM known WHERE place = 1) k
  ON n.package_size_name IS NOT DISTINCT FROM k.package_size_name AND n.material_id IS NOT DISTINCT FROM k.material_id
 AND n.brand IS NOT DISTINCT FROM k.brand AND n.prod_category IS NOT DISTINCT FROM k.prod_category
 AND n.corporate_entity IS NOT DISTINCT FROM k.corporate_entity AND n.banner IS NOT DISTINCT FROM k.banner
 AND n.regional IS NOT DISTINCT FROM k.regional AND n.partner IS NOT DISTINCT FROM k.partner AND n.week_date = k.week_date
WHERE k.week_date IS NULL OR k.units_sold IS DISTINCT FROM n.units_sold
