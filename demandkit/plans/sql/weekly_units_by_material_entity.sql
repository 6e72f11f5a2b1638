SELECT material_id, corporate_entity, week_date, sum(coalesce(units_sold, 0)) AS units_sold
FROM demand_long WHERE week_date < DATE '2022-06-01'
GROUP BY material_id, corporate_entity, week_date
