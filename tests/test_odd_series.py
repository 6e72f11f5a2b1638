"""Jobs over a long table with missing keys, missing units and repeated rows, and over an empty one."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from demandkit.columns import DIMENSIONS
from demandkit.models.adf import adf_test
from demandkit.plans import model_queries, queries

FIRST = dt.date(2020, 1, 4)
SCHEMA = ", ".join(f"{d} string" for d in DIMENSIONS) + ", week_date date, units_sold decimal(18,4), loaded_at timestamp"
LOADED = dt.datetime(2022, 1, 1)


def sold(partner, week, units, loaded=LOADED):
    """A made-up row of a series that has no banner."""
    keys = [partner if d == "partner" else None if d == "banner" else "x" for d in DIMENSIONS]
    return (*keys, FIRST + dt.timedelta(7 * week), None if units is None else Decimal(units), loaded)


def long_table(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "demand_long.parquet"))
    return str(tmp_path)


def test_stationarity_report_of_odd_series(spark, tmp_path):
    units = [int(x) for x in np.random.default_rng(1).integers(0, 50, 30)]
    rows = [sold(p, i, x) for p in (None, "") for i, x in enumerate(units)]
    rows += [sold(None, 3, 5), sold(None, 3, 5), sold("", 30, None), sold("short", 0, 1)]
    got = model_queries.stationarity_report(spark, long_table(spark, tmp_path, rows)).collect()
    without_partner, empty_partner = list(units), [*units, 0]
    without_partner[3] += 10
    assert len(got) == 61
    for partner, series in ((None, without_partner), ("", empty_partner)):
        mine = sorted((r for r in got if r.partner == partner), key=lambda r: r.week_date)
        test = adf_test(np.asarray(series, float))
        assert [r.rolling_mean for r in mine] == [None] * 11 + [pytest.approx(np.mean(series[i - 11 : i + 1])) for i in range(11, len(series))]
        assert all(r.banner is None and r.p_value == pytest.approx(test["p_value"]) and r.stationary == (test["p_value"] < 0.05) for r in mine)


def test_stationarity_report_of_an_empty_table(spark, tmp_path):
    assert model_queries.stationarity_report(spark, long_table(spark, tmp_path, [])).count() == 0


def test_demand_shifts_of_odd_series(spark, tmp_path):
    rows = [sold(None, i, 4) for i in range(30) if i != 3] + [sold(None, 3, 2), sold(None, 3, 2), sold(None, 3, None)]
    rows += [sold("", i, None if i < 10 else 10) for i in range(20)] + [sold("late", 130, 1)]
    got = {r.partner: r for r in queries.demand_shift_alerts(spark, long_table(spark, tmp_path, rows)).collect()}
    assert set(got) == {None, ""}
    assert (got[None].banner, got[None].weight, got[None].level, got[None].signal, got[None].shifted) == (None, 0.1, 4, None, False)
    assert got[""].signal == pytest.approx(1) and got[""].shifted


def test_demand_shifts_of_an_empty_table(spark, tmp_path):
    assert queries.demand_shift_alerts(spark, long_table(spark, tmp_path, [])).count() == 0


def test_first_loads_of_odd_series(spark, tmp_path):
    later = LOADED + dt.timedelta(1)
    rows = [sold(None, 0, 9), sold(None, 0, 5), sold(None, 0, 1, later), sold(None, 0, 1, later)]
    rows += [sold("", 0, 3), sold("", 0, None), sold("", 1, None, later), sold("", 1, 8)]
    got = queries.first_load_per_week(spark, long_table(spark, tmp_path, rows)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([sold(None, 0, 5), sold("", 0, None), sold("", 1, 8)], key=str)


def test_first_loads_of_an_empty_table(spark, tmp_path):
    assert queries.first_load_per_week(spark, long_table(spark, tmp_path, [])).count() == 0
