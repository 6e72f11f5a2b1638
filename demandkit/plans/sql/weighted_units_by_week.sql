SELECT material_id, corporate_entity, week_date,
  CAST(sum(units_sold * units_sold) AS DOUBLE) / nullif(CAST(sum(units_sold) AS DOUBLE), 0) AS weighted_average
FROM demand_long WHERE week_date < DATE '2022-06-01'
GROUP BY material_id, corporate_entity, week_date
