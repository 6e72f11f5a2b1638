SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, units_sold, loaded_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date ORDER BY loaded_at DESC, units_sold DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date) AS versions
  FROM demand_long) WHERE rn = 1
