WITH c AS (SELECT column_name, value, count(*) AS rows
  FROM (UNPIVOT (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner FROM demand_long) ON package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) AS rank FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, rows FROM r WHERE rank <= 10
