-- Per column of the long table: type, null share, distinct non-null values, numeric range of units, string lengths.
SELECT 'package_size_name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE package_size_name IS NULL) / count(*) AS null_share, count(DISTINCT package_size_name) AS distinct_values, NULL::DOUBLE AS numeric_min, NULL::DOUBLE AS numeric_max, NULL::DOUBLE AS numeric_mean, min(length(package_size_name))::INTEGER AS min_length, max(length(package_size_name))::INTEGER AS max_length FROM demand_long
UNION ALL SELECT 'material_id', 'string', count(*) FILTER (WHERE material_id IS NULL) / count(*), count(DISTINCT material_id), NULL, NULL, NULL, min(length(material_id)), max(length(material_id)) FROM demand_long
UNION ALL SELECT 'brand', 'string', count(*) FILTER (WHERE brand IS NULL) / count(*), count(DISTINCT brand), NULL, NULL, NULL, min(length(brand)), max(length(brand)) FROM demand_long
UNION ALL SELECT 'prod_category', 'string', count(*) FILTER (WHERE prod_category IS NULL) / count(*), count(DISTINCT prod_category), NULL, NULL, NULL, min(length(prod_category)), max(length(prod_category)) FROM demand_long
UNION ALL SELECT 'corporate_entity', 'string', count(*) FILTER (WHERE corporate_entity IS NULL) / count(*), count(DISTINCT corporate_entity), NULL, NULL, NULL, min(length(corporate_entity)), max(length(corporate_entity)) FROM demand_long
UNION ALL SELECT 'banner', 'string', count(*) FILTER (WHERE banner IS NULL) / count(*), count(DISTINCT banner), NULL, NULL, NULL, min(length(banner)), max(length(banner)) FROM demand_long
UNION ALL SELECT 'regional', 'string', count(*) FILTER (WHERE regional IS NULL) / count(*), count(DISTINCT regional), NULL, NULL, NULL, min(length(regional)), max(length(regional)) FROM demand_long
UNION ALL SELECT 'partner', 'string', count(*) FILTER (WHERE partner IS NULL) / count(*), count(DISTINCT partner), NULL, NULL, NULL, min(length(partner)), max(length(partner)) FROM demand_long
UNION ALL SELECT 'week_date', 'date', count(*) FILTER (WHERE week_date IS NULL) / count(*), count(DISTINCT week_date), NULL, NULL, NULL, NULL, NULL FROM demand_long
UNION ALL SELECT 'units_sold', 'decimal(18,4)', count(*) FILTER (WHERE units_sold IS NULL) / count(*), count(DISTINCT units_sold), min(units_sold)::DOUBLE, max(units_sold)::DOUBLE, avg(units_sold::DOUBLE), NULL, NULL FROM demand_long
UNION ALL SELECT 'loaded_at', 'timestamp', count(*) FILTER (WHERE loaded_at IS NULL) / count(*), count(DISTINCT loaded_at), NULL, NULL, NULL, NULL, NULL FROM demand_long
