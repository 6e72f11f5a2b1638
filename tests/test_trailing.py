"""Profiles of the past year, against the rows that they summarise."""

import numpy as np
import pytest

from demandkit.operators import trailing
from demandkit.plans import queries
from folders import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profiles_are_close_to_the_rows_of_the_year(spark, scale):
    folder = data_dir(scale)
    rows = spark.read.parquet(f"{folder}/demand_long.parquet").select("corporate_entity", "week_date", "partner", "units_sold").toPandas()
    rows = rows.dropna(subset=["corporate_entity", "week_date"])
    day = np.array(rows["week_date"], "datetime64[D]")
    reported = rows["units_sold"].notna().to_numpy()
    got = queries.trailing_year_profile(spark, folder).collect()
    assert len(got) == len(rows[["corporate_entity", "week_date"]].drop_duplicates())
    for r in got[:: max(1, len(got) // 300)]:
        end = np.datetime64(r.week_date)
        own = rows[(rows["corporate_entity"] == r.corporate_entity).to_numpy() & reported & (day <= end) & (day > end - 364)]
        assert r.reported == len(own)
        assert abs(r.partners - own["partner"].nunique()) <= max(1, 0.05 * own["partner"].nunique())
        units = own["units_sold"].astype(float)
        for value, rank in ((r.units_median, 0.5), (r.units_p90, 0.9)):
            assert value is None if units.empty else (units < value).mean() <= rank + 0.02 and (units <= value).mean() >= rank - 0.02


def test_an_empty_table_has_no_profile(spark):
    empty = spark.createDataFrame([], "corporate_entity string, week_date date, partner string, units_sold decimal(18,4)")
    assert trailing.trailing_profiles(trailing.week_summaries(empty, "corporate_entity"), "corporate_entity").isEmpty()
