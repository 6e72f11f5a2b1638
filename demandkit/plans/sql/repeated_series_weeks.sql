SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, count(*) AS rows,
       count(DISTINCT units_sold) + max(CASE WHEN units_sold IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       count(DISTINCT units_sold) + max(CASE WHEN units_sold IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM demand_long GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date HAVING count(*) >= 2
