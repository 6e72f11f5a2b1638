WITH cells AS (SELECT * FROM demand_wide UNPIVOT INCLUDE NULLS (cell FOR source_column IN (COLUMNS('^wk_')))),
t AS (SELECT *, regexp_replace(cell, '^[ \t]+|[ \t]+$', '', 'g') AS txt FROM cells)
SELECT left(package_size_name, 254) AS package_size_name, left(material_id, 254) AS material_id, left(brand, 254) AS brand,
  left(prod_category, 254) AS prod_category, left(corporate_entity, 254) AS corporate_entity, left(banner, 254) AS banner,
  left(regional, 254) AS regional, left(partner, 254) AS partner,
  CAST(strptime(substr(source_column, 4), '%Y_%m_%d') AS DATE) AS week_date,
  CASE WHEN regexp_matches(txt, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(txt AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) END AS units_sold
FROM t
