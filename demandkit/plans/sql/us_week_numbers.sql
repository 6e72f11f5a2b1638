SELECT DISTINCT week_date,
  CAST((dayofyear(week_date) + dayofweek(date_trunc('year', week_date)) - 1) // 7 + 1 AS INTEGER) AS week,
  CAST(year(week_date) AS INTEGER) AS year
FROM demand_long
