SELECT column_name, null_count, rows FROM (
  UNPIVOT (
    SELECT count(*) AS rows,
      count(*) - count(package_size_name) AS package_size_name, count(*) - count(material_id) AS material_id,
      count(*) - count(brand) AS brand, count(*) - count(prod_category) AS prod_category,
      count(*) - count(corporate_entity) AS corporate_entity, count(*) - count(banner) AS banner,
      count(*) - count(regional) AS regional, count(*) - count(partner) AS partner,
      count(*) - count(week_date) AS week_date, count(*) - count(units_sold) AS units_sold,
      count(*) - count(loaded_at) AS loaded_at
    FROM demand_long)
  ON package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week_date, units_sold, loaded_at
  INTO NAME column_name VALUE null_count)
