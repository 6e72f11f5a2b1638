SELECT regexp_replace(left(package_size_name, 254), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+$', '', 'g') AS package_size_name,
  regexp_replace(left(material_id, 254), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+$', '', 'g') AS material_id,
  regexp_replace(left(brand, 254), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+$', '', 'g') AS brand,
  regexp_replace(left(prod_category, 254), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+$', '', 'g') AS prod_category,
  regexp_replace(left(corporate_entity, 254), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+$', '', 'g') AS corporate_entity,
  regexp_replace(left(banner, 254), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+$', '', 'g') AS banner,
  regexp_replace(left(regional, 254), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+$', '', 'g') AS regional,
  regexp_replace(left(partner, 254), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]+$', '', 'g') AS partner,
  count(*) AS source_rows
FROM demand_wide GROUP BY ALL
