import datetime as dt

from pyspark.sql import functions as F

from demandkit.operators.events import normalize_events, prior_year_baselines, replacement_counts, validate_calendar

D = dt.date

EVENTS = [
    ("shock", D(2020, 3, 11), D(2020, 3, 23)),
    ("overlap", D(2020, 3, 15), D(2020, 3, 21)),
    ("repeat", D(2021, 3, 7), D(2021, 3, 13)),
    ("new_year", D(2020, 12, 20), D(2021, 1, 9)),
    (None, D(2020, 5, 31), D(2020, 6, 6)),
]

# (key, week date, units, expected units after normalization)
ROWS = [
    ("a", D(2019, 3, 16), 10, [10]),
    ("a", D(2019, 3, 23), 20, [20]),
    ("a", D(2019, 3, 30), None, [None]),
    ("a", D(2019, 6, 8), 30, [30]),
    ("a", D(2019, 12, 28), 40, [40]),
    ("a", D(2020, 3, 14), 100, [10]),
    ("a", D(2020, 3, 21), 200, [20, 20]),
    ("a", D(2020, 3, 28), 300, [300]),
    ("a", D(2020, 6, 6), 400, [400]),
    ("a", D(2020, 12, 26), 500, [500]),
    ("a", D(2021, 3, 13), 600, [100]),
    ("b", D(2019, 3, 11), 4, [4]),
    ("b", D(2019, 3, 16), 7, [7]),
    ("b", D(2019, 3, 23), 9, [9]),
    ("b", D(2020, 3, 14), None, [5.5]),
    (None, D(2019, 3, 16), 1, [1]),
    (None, D(2020, 3, 14), 2, [2]),
]


def _frames(spark):
    events = spark.createDataFrame(EVENTS, "event_name string, start_date date, end_date date")
    long = spark.createDataFrame([(k, d, u) for k, d, u, _ in ROWS], "material_id string, week_date date, units int").select(
        "material_id", "week_date", F.col("units").cast("decimal(18,4)").alias("units_sold")
    )
    return long, events


def test_normalization_hand_cases(spark):
    long, events = _frames(spark)
    out = normalize_events(long, events, keys=["material_id"]).collect()
    assert len(out) == 18
    got = sorted(((r.material_id or "", r.week_date, r.units_sold) for r in out), key=lambda t: (t[0], t[1], t[2] is None, t[2] or 0))
    want = sorted(((k or "", d, None if e is None else float(e)) for k, d, _, exp in ROWS for e in exp), key=lambda t: (t[0], t[1], t[2] is None, t[2] or 0))
    assert got == want


def test_baselines_and_counts(spark):
    long, events = _frames(spark)
    base = {(r.material_id, r.week, r.year, r.event_name): (r.baseline, r.matched_rows) for r in prior_year_baselines(long, events, ["material_id"]).collect()}
    assert base[("b", 11, 2019, "shock")] == (5.5, 2)
    assert base[("a", 13, 2019, "shock")] == (None, 1)
    assert base[("a", 11, 2020, "repeat")] == (100.0, 1)
    counts = dict(replacement_counts(long, events, ["material_id"]).collect())
    assert counts == {"shock": 3, "overlap": 1, "repeat": 1, "new_year": 0}


def test_event_match_is_a_broadcast_equi_join(spark):
    long, events = _frames(spark)
    plan = normalize_events(long, events, keys=["material_id"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_calendar_validation(spark):
    rows = EVENTS + [("shock", D(2020, 3, 11), D(2020, 3, 23)), ("late", D(2021, 5, 9), D(2021, 5, 1))]
    events = spark.createDataFrame(rows, "event_name string, start_date date, end_date date")
    got = {(r.event_name, r.start_date): (r.copies, r.status, r.overlaps) for r in validate_calendar(events).collect()}
    assert got[("shock", D(2020, 3, 11))] == (2, "usable", True)
    assert got[("overlap", D(2020, 3, 15))] == (1, "usable", True)
    assert got[("repeat", D(2021, 3, 7))] == (1, "usable", False)
    assert got[("new_year", D(2020, 12, 20))] == (1, "crosses_year", False)
    assert got[(None, D(2020, 5, 31))] == (1, "unnamed", False)
    assert got[("late", D(2021, 5, 9))] == (1, "reversed", False)


def _units(rows):
    return sorted(((r.material_id or "", r.week_date, r.units_sold) for r in rows), key=lambda t: (t[0], t[1], t[2] is None, t[2] or 0))


def test_collapse_keeps_each_row_once(spark):
    long, events = _frames(spark)
    out = normalize_events(long, events, keys=["material_id"], on_overlap="collapse").collect()
    assert len(out) == len(ROWS)
    got = {(r.material_id, r.week_date): r.units_sold for r in out}
    # Both events cover this week; the baseline is the mean of the prior-year rows once.
    assert got[("a", D(2020, 3, 21))] == 20.0
    assert got[("b", D(2020, 3, 14))] == 5.5 and got[("a", D(2021, 3, 13))] == 100.0


def test_split_years_matches_events_across_new_year(spark):
    long, events = _frames(spark)
    default = {(r.material_id, r.week_date): r.units_sold for r in normalize_events(long, events, keys=["material_id"]).collect()}
    split = _units(normalize_events(long, events, keys=["material_id"], split_years=True).collect())
    assert default[("a", D(2020, 12, 26))] == 500.0
    assert ("a", D(2020, 12, 26), 40.0) in split and ("a", D(2020, 12, 26), 500.0) not in split
    # Everything else is as without the switch.
    rest = [t for t in split if t[:2] != ("a", D(2020, 12, 26))]
    assert rest == [t for t in _units(normalize_events(long, events, keys=["material_id"]).collect()) if t[:2] != ("a", D(2020, 12, 26))]


def test_unknown_overlap_mode_is_rejected(spark):
    import pytest

    long, events = _frames(spark)
    with pytest.raises(ValueError):
        normalize_events(long, events, keys=["material_id"], on_overlap="merge")


def test_unit_effects_count_the_rows_that_normalization_replaces(spark):
    from folders import data_dir
    from demandkit.plans import queries

    folder = data_dir("sf0.01")
    effects = queries.event_unit_effect(spark, folder).groupBy("event_name").agg({"rows": "sum"})
    replaced = {r.event_name: r.rows_replaced for r in queries.event_replacement_counts(spark, folder).collect() if r.rows_replaced}
    assert {r[0]: r[1] for r in effects.collect()} == replaced


def test_one_customer_and_product_equals_its_part_of_all(spark):
    from folders import data_dir
    from demandkit.plans import queries

    folder = data_dir("sf0.01")
    whole = queries.smoothed_weekly_units(spark, folder)
    customer, product = whole.groupBy("corporate_entity", "material_id").count().orderBy("count", "corporate_entity", "material_id", ascending=False).first()[:2]
    want = {r.week_date: (r.units_sold, r.moving_average) for r in whole.where((whole.corporate_entity == customer) & (whole.material_id == product)).collect()}
    got = {r.week_date: (r.units_sold, r.moving_average) for r in queries.customer_product_units(spark, folder, customer, product).collect()}
    assert got.keys() == want.keys() and all(abs(a - b) < 1e-6 for k in got for a, b in zip(got[k], want[k]))
