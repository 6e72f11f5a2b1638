SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, sum(coalesce(units_sold, 0)) AS units_sold, count(*) AS rows
FROM demand_long GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date
