SELECT material_id, CAST(dense_rank() OVER (ORDER BY material_id) AS INTEGER) AS material_code
FROM (SELECT DISTINCT material_id FROM demand_long WHERE material_id IS NOT NULL)
