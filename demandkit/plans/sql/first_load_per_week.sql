SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, units_sold, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date ORDER BY loaded_at ASC, units_sold ASC NULLS FIRST) AS rn
  FROM demand_long) WHERE rn = 1
