SELECT DISTINCT week_date,
  CAST((dayofyear(week_date) + dayofweek(date_trunc('year', week_date)) - 1) // 7 + 1 AS INTEGER) AS us_week,
  CAST((dayofyear(week_date) + isodow(date_trunc('year', week_date)) - 2) // 7 + 1 AS INTEGER) AS uk_week,
  CAST(weekofyear(week_date) AS INTEGER) AS iso_week,
  CAST(isoyear(week_date) AS INTEGER) AS iso_year
FROM demand_long
