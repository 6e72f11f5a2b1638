"""Forecasts of the customer hierarchy and distorted periods, against direct computations."""

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from demandkit.operators import hierarchy
from demandkit.operators.distortions import distorted_periods
from demandkit.operators.hierarchy import CUSTOMER_LEVELS, hierarchy_forecasts

FIRST, YEAR = dt.date(2021, 1, 2), dt.timedelta(364)


def test_levels_equal_a_direct_computation_and_add_up(spark):
    rng = random.Random(2)
    customers = [("e", "b", "r", "p"), ("e", "b", "r", "q"), ("e", None, "r", "p"), ("f", None, None, None)]
    rows = [("m", *c, FIRST + dt.timedelta(7 * i), rng.choice([None, 1, 5, 9])) for c in customers for i in range(80) if rng.random() < 0.9]
    rows += [("new", "e", "b", "r", "p", dt.date(2022, 6, 4), 3), *rows[:5]]
    schema = "material_id string, corporate_entity string, banner string, regional string, partner string, week_date date, units_sold int"
    got = hierarchy_forecasts(spark.createDataFrame(rows, schema), "2022-06-01").collect()

    units, dates, cutoff = defaultdict(lambda: defaultdict(int)), {r[5] for r in rows}, dt.date(2022, 6, 1)
    for material, *customer, day, sold in rows:
        for depth, level in enumerate(["material", *CUSTOMER_LEVELS]):
            units[(material, level, *customer[:depth], *[None] * (4 - depth))][day] += sold or 0
    units = {node: own for node, own in units.items() if min(own) < cutoff}
    paired = [d for d in dates if d < cutoff and d - YEAR in dates]
    assert len(got) == 6 * len(units)
    for r in got:
        own = units[tuple(r[:6])]
        changes = [own.get(d, 0) - own.get(d - YEAR, 0) for d in paired]
        assert r.week_date == dt.date(2022, 6, 4) + dt.timedelta(7 * (r.step - 1))
        assert r.forecast == pytest.approx(own.get(r.week_date - YEAR, 0) + statistics.mean(changes))
        assert r.forecast_high_95 - r.forecast == pytest.approx(1.959964 * statistics.stdev(changes) * (1 + 1 / len(paired)) ** 0.5)
        assert r.forecast_low_95 <= r.forecast_low_90 <= r.forecast <= r.forecast_high_90 <= r.forecast_high_95
        assert r.actual == own.get(r.week_date)
    for step in range(1, 7):
        sums = {level: sum(r.forecast for r in got if r.level == level and r.step == step) for level in ["material", *CUSTOMER_LEVELS]}
        assert all(s == pytest.approx(sums["material"]) for s in sums.values())


def test_distorted_weeks_form_periods(spark):
    units = [100 + (i * 7) % 5 for i in range(40)]
    units[10] = units[11] = 200
    units[12], units[30] = 10, 0
    day = [FIRST + dt.timedelta(7 * i) for i in range(40)]
    weekly = spark.createDataFrame([("a", d, u) for d, u in zip(day, units)] + [("still", d, 5) for d in day], "entity string, week_date date, units_sold int")
    calendar = spark.createDataFrame([(None, day[30] - dt.timedelta(20), day[30] - dt.timedelta(6)), ("reversed", day[12], day[10])], "event_name string, start_date date, end_date date")
    got = {r.start_date: r for r in distorted_periods(weekly, calendar, "entity").collect()}
    usual = [statistics.median(units[max(0, i - 6) : i + 7]) for i in range(40)]
    want = {10: (11, False), 12: (12, False), 30: (30, True)}
    assert set(got) == {day[i] - dt.timedelta(6) for i in want}
    for first, (last, listed) in want.items():
        r = got[day[first] - dt.timedelta(6)]
        assert (r.entity, r.end_date, r.weeks, r.in_calendar) == ("a", day[last], last - first + 1, listed)
        assert r.unit_effect == pytest.approx(sum(units[i] - usual[i] for i in range(first, last + 1)))


def test_customer_nodes_are_summed_without_another_shuffle(spark):
    sales = spark.createDataFrame([("m", "e", "b", "r", "p", None, 1.0)], "material_id string, corporate_entity string, banner string, regional string, partner string, week_date date, units_sold double")
    products, customers = hierarchy._node_units(sales, 1, "material_id", hierarchy.CUSTOMER_LEVELS)
    assert customers._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(row.level for row in customers.collect()) == ["banner", "corporate_entity", "partner", "regional"]
    assert [row.level for row in products.collect()] == ["material"]
