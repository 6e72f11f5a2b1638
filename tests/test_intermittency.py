"""Intermittency measures against hand-computed values on built series."""

import datetime as dt

import pytest

from demandkit.operators.intermittency import intermittency


def _frame(spark, series):
    rows = []
    for key, values in series.items():
        for i, v in enumerate(values):
            rows.append((key, dt.date(2019, 1, 5) + dt.timedelta(days=7 * i), None if v is None else float(v)))
    return spark.createDataFrame(rows, "k string, week_date date, units_sold double")


def test_measures_and_classes(spark):
    series = {
        "smooth": [10, 11, 9, 10, 10],
        "lumpy": [0, 0, 50, 0, 0, 1, 0, 0, 90],
        "intermittent": [5, 0, 0, 5, 0, 0, 6],
        "erratic": [1, 40, 2, 80, 3],
        "none": [0, 0, 0],
        "one": [0, 7, 0],
        # Non-zero sizes averaging zero (a sale and its return) give no CV².
        "cancel": [5, -5],
        "null_key": [3, 3],
    }
    df = _frame(spark, series)
    got = {r.k: r for r in intermittency(df, ["k"]).collect()}
    assert got["smooth"].demand_class == "smooth" and got["smooth"].mean_interval == 1.0
    assert got["lumpy"].weeks == 9 and got["lumpy"].zero_weeks == 6 and got["lumpy"].nonzero_weeks == 3
    assert got["lumpy"].mean_interval == pytest.approx((8 - 2) / 2)
    assert got["lumpy"].demand_class == "lumpy"
    assert got["intermittent"].mean_interval == pytest.approx(3.0)
    sizes = [5, 5, 6]
    mean = sum(sizes) / 3
    sd = (sum((s - mean) ** 2 for s in sizes) / 2) ** 0.5
    assert got["intermittent"].cv2 == pytest.approx((sd / mean) ** 2)
    assert got["intermittent"].demand_class == "intermittent"
    assert got["erratic"].demand_class == "erratic"
    assert got["none"].demand_class == "no_demand" and got["none"].mean_interval is None and got["none"].zero_share == 1.0
    assert got["one"].demand_class == "single_demand" and got["one"].cv2 is None
    assert got["cancel"].cv2 is None and got["cancel"].demand_class == "erratic"


def test_null_keys_group_together_and_order_does_not_matter(spark):
    rows = [(None, dt.date(2019, 1, 5) + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate([0, 4, 0, 4])]
    df = spark.createDataFrame(rows[::-1], "k string, week_date date, units_sold double").repartition(3)
    (r,) = intermittency(df, ["k"]).collect()
    assert r.k is None and r.weeks == 4 and r.mean_interval == 2.0


def _croston_by_recursion(values, alpha):
    """Croston's recursion as usually written: update size and interval at each demand."""
    size = interval = None
    since = 0
    for v in values:
        since += 1
        if v is None or v == 0:
            continue
        if size is None:
            size, interval = v, since
        else:
            size += alpha * (v - size)
            interval += alpha * (since - interval)
        since = 0
    return size, interval


def test_croston_matches_the_recursion(spark):
    from demandkit.operators.intermittency import croston

    series = {
        "lumpy": [0, 0, 50, 0, 0, 1, 0, 0, 90, 0],
        "dense": [3, 4, 5, 6, 7, 8],
        "leading_demand": [9, 0, 0, 0, 2],
        "with_nulls_and_returns": [None, 5, 0, -2, None, 0, 0, 8],
        "single": [0, 0, 7, 0],
        "none": [0, 0, 0],
    }
    df = _frame(spark, series)
    alpha = 0.2
    got = {}
    for r in croston(df, ["k"], alpha=alpha, horizon=3).collect():
        got.setdefault(r.k, []).append(r)
    assert "none" not in got
    for key, values in series.items():
        if key == "none":
            continue
        size, interval = _croston_by_recursion(values, alpha)
        rows = sorted(got[key], key=lambda r: r.step)
        assert [r.step for r in rows] == [1, 2, 3]
        last = dt.date(2019, 1, 5) + dt.timedelta(days=7 * (len(values) - 1))
        assert [r.week_date for r in rows] == [last + dt.timedelta(days=7 * s) for s in (1, 2, 3)]
        for r in rows:
            assert r.demand_size == pytest.approx(size) and r.demand_interval == pytest.approx(interval)
            assert r.forecast == pytest.approx(size / interval)
            assert r.forecast_sba == pytest.approx((1 - alpha / 2) * size / interval)
