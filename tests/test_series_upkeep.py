"""History loads, repaired dimensions, demand shifts and differences, against direct computations."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS
from demandkit.operators import differencing, history, repair, smoothing
from demandkit.plans import queries
from folders import data_dir

FIRST = dt.date(2019, 1, 5)


def weekly(spark, series):
    rows = [(key, FIRST + dt.timedelta(7 * i), float(x)) for key, values in series.items() for i, x in enumerate(values)]
    return spark.createDataFrame(rows, "key string, week_date date, units_sold double")


def test_a_load_that_comes_twice_counts_once(spark, tmp_path):
    day = [dt.date(2022, 1, 1), dt.date(2022, 1, 8), None]
    schema = "week_date date, partner string, units_sold decimal(18,4)"
    old = spark.createDataFrame([(day[0], "a", None), (day[1], "b", None)], schema)
    new = spark.createDataFrame([(day[1], "b", None), (day[1], "b", None), (day[2], "c", None)], schema)
    path = str(tmp_path / "history")
    history.append_load(old, path, "first")
    untouched = {f: f.stat().st_mtime_ns for f in (tmp_path / "history" / "week_date=2022-01-01").rglob("*.parquet")}
    for _ in range(2):
        history.append_load(new, path, "second")
        stored = history.read_history(spark, path, old)
        assert sorted(stored.collect(), key=str) == sorted(old.union(new).collect(), key=str)
    assert untouched and all(f.stat().st_mtime_ns == t for f, t in untouched.items())


def test_the_history_ends_equal_to_the_long_table(spark):
    folder = data_dir("sf0.001")
    rows = queries.append_new_load(spark, folder).collect()
    total = {r.week_date: (r.n, r.units) for r in spark.read.parquet(f"{folder}/demand_long.parquet").groupBy("week_date").agg(F.count("*").alias("n"), F.sum("units_sold").alias("units")).collect()}
    assert rows and all(r.rows_after == r.rows_before + r.rows_added == total[r.week_date][0] and r.units_after == (total[r.week_date][1] or 0) for r in rows)


def test_missing_dimensions_come_from_the_same_owner(spark):
    rows = [("p", "x", "m", "b"), ("p", None, "m", None), ("q", "x", "n", "b"), ("q", "y", "n", "c"), ("q", None, "n", None), (None, None, None, None), ("r", None, "m", "b"), ("p", None, "m", None)]
    df = spark.createDataFrame(rows, "partner string, banner string, material_id string, brand string")
    owners = {"partner": ["banner"], "material_id": ["brand"]}
    got = repair.fill_from_owner(df, owners)
    want = [("p", "x", "m", "b", 0), ("p", "x", "m", "b", 2), ("q", "x", "n", "b", 0), ("q", "y", "n", "c", 0), ("q", None, "n", None, 0), (None, None, None, None, 0), ("r", None, "m", "b", 0), ("p", "x", "m", "b", 2)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert repair.fill_from_owner(got.drop("filled"), owners).where("filled > 0").isEmpty()


def test_demand_shifts_equal_a_direct_recursion(spark):
    rng = random.Random(3)
    series = {"flat": [4] * 30, "one": [7], "step": [10 + rng.random() for _ in range(40)] + [30] * 9, "noise": [rng.randint(0, 50) for _ in range(60)]}
    known = 35
    got = {r.key: r for r in smoothing.demand_shifts(weekly(spark, series), str(FIRST + dt.timedelta(7 * known)), ["key"]).collect()}

    def fold(values, weight):
        level, total, error, size = values[0], 0.0, 0.0, 0.0
        for x in values[1:]:
            e = x - level
            level, total, error, size = level + weight * e, total + e * e, error + 0.1 * (e - error), size + 0.1 * (abs(e) - size)
        return level, total, error, size

    for key, values in series.items():
        weight = min(smoothing.WEIGHTS, key=lambda w: (fold(values[:known], w)[1], w))
        level, _, error, size = fold(values, weight)
        assert (got[key].weight, got[key].level) == (weight, pytest.approx(level))
        assert got[key].signal == (pytest.approx(error / size) if size else None)
        assert got[key].shifted == (size > 0 and abs(error / size) > 0.5)


def direct_kpss(x):
    x = np.asarray(x, float)
    if (x == x[0]).all():
        return 0.0
    n, e = len(x), x - x.mean()
    lags = math.floor(3 * math.sqrt(n) / 13)
    v = e @ e / n + 2 * sum((1 - j / (lags + 1)) * (e[j:] @ e[:-j]) / n for j in range(1, lags + 1))
    return (np.cumsum(e) ** 2).sum() / (n * n * v)


def direct_strength(x):
    """Seasonal strength by position, with the trend as a mean of 53 rows, half weight at the ends."""
    x = np.asarray(x, float)
    if len(x) < 104:
        return None
    at = np.arange(26, len(x) - 26)
    rest = np.array([x[i] - (x[i - 25 : i + 26].sum() + (x[i - 26] + x[i + 26]) / 2) / 52 for i in at])
    phase = np.array([rest[at % 52 == k].mean() for k in range(52)])
    residual = rest - (phase - phase.mean())[at % 52]
    return max(0.0, 1 - residual.var() / rest.var()) if rest.var() else 0.0


def test_differences_equal_a_direct_computation(spark):
    rng = np.random.default_rng(5)
    season = 50 * np.sin(np.arange(170) * 2 * np.pi / 52)
    series = {
        "noise": rng.normal(size=120),
        "season": season + rng.normal(size=170),
        "walk": np.cumsum(rng.normal(size=90)),
        "curve": np.arange(80.0) ** 3,
        "flat": [3.0] * 110,
        "short": [1.0] * 19,
    }
    got = {r.key: r for r in differencing.differences_needed(weekly(spark, series), ["key"]).collect()}
    assert set(got) == set(series) - {"short"}
    for key, r in got.items():
        x = np.asarray(series[key], float)
        strength = direct_strength(x)
        assert r.seasonal_strength == (None if strength is None else pytest.approx(strength))
        assert r.seasonal_differences == int((strength or 0) > 0.64)
        x = x[52:] - x[:-52] if r.seasonal_differences else x
        assert r.kpss == pytest.approx(direct_kpss(x))
        assert r.differences == next((d for d in (0, 1) if direct_kpss(np.diff(x, d)) <= 0.463), 2)


def test_jobs_return_a_row_for_every_series(spark):
    folder = data_dir("sf0.001")
    n = queries.weekly_input(spark, folder).select(*DIMENSIONS).distinct().count()
    assert queries.demand_shift_alerts(spark, folder).count() == n
    assert 0 < queries.differences_needed(spark, folder).count() <= n
    assert queries.fill_missing_dimensions(spark, folder).count() == spark.read.parquet(f"{folder}/demand_long.parquet").count()
