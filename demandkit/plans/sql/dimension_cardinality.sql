SELECT column_name, count(DISTINCT value) AS distinct_values, count(*) FILTER (WHERE value IS NULL) AS null_rows
FROM (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner FROM demand_long) UNPIVOT INCLUDE NULLS (value FOR column_name IN (package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner))
GROUP BY column_name
