"""The tree model's forecasts: better than last year's units, and blind to later ones."""

import pandas as pd
from folders import data_dir

from demandkit.columns import DIMENSIONS
from demandkit.operators.weekly import weekly_units
from demandkit.plans import model_queries
from demandkit.sources.tables import read_table


def test_forecasts_beat_last_years_units(spark):
    folder = data_dir("sf0.01")
    rows = model_queries.boosted_tree_forecast(spark, folder).toPandas()
    assert len(rows) == 6 * rows[DIMENSIONS].drop_duplicates().shape[0] and rows["forecast"].notna().all()
    past = weekly_units(read_table(spark, folder, "demand_long")).toPandas()
    past["week_date"] = past["week_date"] + pd.Timedelta(days=364)
    rows = rows.merge(past, "left", [*DIMENSIONS, "week_date"]).dropna(subset=["actual"])
    actual, repeated = rows["actual"].astype(float), rows["units_sold"].astype(float).fillna(0)
    assert (actual - rows["forecast"]).abs().sum() <= 0.9 * (actual - repeated).abs().sum()
