SELECT * FROM demand_long WHERE units_sold IS NOT NULL
