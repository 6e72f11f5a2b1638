import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandkit.operators import decompose, profile, weekly, windows


def _series(spark, values, key="s", start=dt.date(2019, 1, 5)):
    rows = [(key, start + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, week_date date, units_sold double")


def test_neighbor_average(spark):
    df = _series(spark, [10, 20, 40, 80]).unionByName(_series(spark, [7], key="t"))
    got = {(r.k, r.week_date): r.moving_average for r in windows.neighbor_average(df, ["k"]).collect()}
    assert sorted(v for (k, _), v in got.items() if k == "s") == [15, 25, 50, 60]
    assert [v for (k, _), v in got.items() if k == "t"] == [7]


def test_neighbor_average_keeps_real_null_neighbours(spark):
    rows = [("s", dt.date(2019, 1, 5), 1.0), ("s", dt.date(2019, 1, 12), None), ("s", dt.date(2019, 1, 19), 3.0)]
    df = spark.createDataFrame(rows, "k string, week_date date, units_sold double")
    got = [r.moving_average for r in windows.neighbor_average(df, ["k"]).orderBy("week_date").collect()]
    assert got == [None, 2.0, None]


def test_rolling_stats_and_difference(spark):
    df = _series(spark, range(1, 15))
    out = windows.lag_difference(windows.rolling_stats(df, ["k"], window=12), "rolling_mean", ["k"]).orderBy("week_date").collect()
    means = [r.rolling_mean for r in out]
    assert means[:11] == [None] * 11 and means[11:] == [6.5, 7.5, 8.5]
    assert out[11].rolling_std == pytest.approx(3.605551, abs=1e-6)
    assert [r.difference for r in out][:12] == [None] * 12 and [r.difference for r in out][12:] == [1.0, 1.0]


def test_holdout_split(spark):
    df = _series(spark, range(200))
    counts = dict(windows.holdout_split(df, ["k"]).groupBy("split").count().collect())
    assert counts == {"train": 30, "validation": 120, "test": 50}
    short = dict(windows.holdout_split(_series(spark, range(60)), ["k"]).groupBy("split").count().collect())
    assert short == {"test": 50, "validation": 10}


def test_weighted_average(spark):
    rows = [("g", 10.0, 1.0), ("g", 20.0, 3.0), ("h", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "g string, v double, w double")
    got = dict(weekly.weighted_average(df, ["g"], "v", "w").collect())
    assert got == {"g": 17.5, "h": None}


def test_describe_quartiles(spark):
    df = _series(spark, [1, 2, 3, 4])
    r = profile.describe(df, ["k"]).collect()[0]
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 3.25)
    assert r.stddev == pytest.approx(1.290994, abs=1e-6)


def test_fill_week_gaps(spark):
    rows = [("s", dt.date(2022, 3, 12), 1.0), ("s", dt.date(2022, 3, 26), 2.0)]
    df = spark.createDataFrame(rows, "k string, week_date date, units_sold double")
    got = sorted((r.week_date, r.units_sold, r.filled) for r in weekly.fill_week_gaps(df, ["k"]).collect())
    assert got == [(dt.date(2022, 3, 12), 1.0, False), (dt.date(2022, 3, 19), 0.0, True), (dt.date(2022, 3, 26), 2.0, False)]


def test_decomposition_hand_case(spark):
    df = _series(spark, [13, 10, 8, 15, 17, 14, 12, 19, 21, 18, 16, 23])
    out = decompose.seasonal_decompose(df, ["k"], period=4, min_rows=8).orderBy("week_date").collect()
    trend = [r.trend for r in out]
    assert trend[:2] == [None, None] and trend[-2:] == [None, None]
    assert trend[2:-2] == pytest.approx([12, 13, 14, 15, 16, 17, 18, 19])
    assert [r.seasonal for r in out[:4]] == pytest.approx([3, -1, -4, 2])
    assert all(abs(r.residual) < 1e-9 for r in out if r.residual is not None)


def test_histogram_edges(spark):
    rows = [("m", float(x)) for x in [0, 1, 2, 5, 10]] + [("flat", 3.0), ("flat", 3.0)]
    df = spark.createDataFrame(rows, "material_id string, units_sold double")
    got = {(r.material_id, r.bin): (r.lower, r.upper, r.rows) for r in profile.histogram(df, "material_id").collect()}
    assert got[("m", 10)] == (9.0, 10.0, 1)
    assert got[("m", 6)] == (5.0, 6.0, 1)
    assert got[("m", 4)][2] == 0
    assert got[("flat", 1)] == (3.0, 3.0, 2) and ("flat", 2) not in got


def test_sample_is_repeatable_across_partitionings(spark):
    df = spark.range(0, 20000).select((F.col("id") % 997).alias("a"), (F.col("id") % 13).alias("b"))
    one = sorted(tuple(r) for r in profile.sample_rows(df.repartition(3), 500, 7).collect())
    two = sorted(tuple(r) for r in profile.sample_rows(df.repartition(11), 500, 7).collect())
    assert one == two and len(one) == 500


def test_top_values_buckets_match_a_single_ranking(spark):
    rows = [(f"v{i % 37}",) for i in range(3000)] + [("v5",)] * 40 + [("v9",)] * 40
    df = spark.createDataFrame(rows, "d string")
    got = [(r.rank, r.value, r.rows) for r in profile.top_values(df, ["d"], k=10, buckets=8).orderBy("rank").collect()]
    counts = {}
    for (v,) in rows:
        counts[v] = counts.get(v, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert got == [(i + 1, v, c) for i, (v, c) in enumerate(want)]


def test_consecutive_codes(spark):
    from demandkit.operators.codes import consecutive_codes

    values = [f"M_{i:03d}" for i in range(300)] + [None, "M_007"]
    df = spark.createDataFrame([(v,) for v in values], "material_id string").repartition(5)
    got = dict(consecutive_codes(df, "material_id").collect())
    assert got == {v: i + 1 for i, v in enumerate(sorted(set(x for x in values if x)))}
