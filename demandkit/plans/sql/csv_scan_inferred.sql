SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, CAST(sum(coalesce(units_sold, 0)) AS DOUBLE) AS units_sold
FROM demand_long WHERE week_date < DATE '2022-06-01' GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date
