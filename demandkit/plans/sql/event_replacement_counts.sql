WITH d AS (SELECT *, CAST((dayofyear(week_date) + dayofweek(date_trunc('year', week_date)) - 1) // 7 + 1 AS INTEGER) AS week, CAST(year(week_date) AS INTEGER) AS year FROM demand_long),
e AS (SELECT event_name, year(start_date) - 1 AS base_year, CAST((dayofyear(start_date) + dayofweek(date_trunc('year', start_date)) - 1) // 7 + 1 AS INTEGER) AS sw, CAST((dayofyear(end_date) + dayofweek(date_trunc('year', end_date)) - 1) // 7 + 1 AS INTEGER) AS ew
      FROM event_calendar WHERE event_name IS NOT NULL AND year(start_date) = year(end_date)),
cells AS (SELECT DISTINCT event_name, base_year, unnest(range(sw, ew + 1)) AS week FROM e WHERE sw <= ew),
m AS (SELECT d.*, cells.event_name FROM d JOIN cells ON d.year = cells.base_year AND d.week = cells.week),
base AS (SELECT package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week, year, event_name, avg(CAST(units_sold AS DOUBLE)) AS baseline, count(*) AS matched_rows
         FROM m GROUP BY package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner, week, year, event_name),
names AS (SELECT DISTINCT event_name FROM event_calendar WHERE event_name IS NOT NULL),
hits AS (SELECT base.event_name, count(*) AS n FROM d JOIN base ON d.package_size_name = base.package_size_name AND d.material_id = base.material_id AND d.brand = base.brand
  AND d.prod_category = base.prod_category AND d.corporate_entity = base.corporate_entity AND d.banner = base.banner
  AND d.regional = base.regional AND d.partner = base.partner AND d.week = base.week AND d.year = base.year + 1 WHERE base.baseline IS NOT NULL GROUP BY base.event_name)
SELECT names.event_name, coalesce(hits.n, 0) AS rows_replaced FROM names LEFT JOIN hits ON names.event_name = hits.event_name
