SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, copies FROM (SELECT *, count(*) AS copies FROM demand_wide GROUP BY ALL) WHERE copies >= 2
