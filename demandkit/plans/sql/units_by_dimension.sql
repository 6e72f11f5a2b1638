SELECT column_name, value, count(*) AS rows, sum(units_sold) AS units_total, avg(CAST(units_sold AS DOUBLE)) AS units_mean
FROM (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, units_sold FROM demand_long) UNPIVOT INCLUDE NULLS (value FOR column_name IN (package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner))
GROUP BY column_name, value
