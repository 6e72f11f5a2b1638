"""Forecasts by least squares against NumPy fits of the same rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS
from demandkit.operators.least_squares import coefficient, product_sums, solved

CUTOFF = "2022-06-01"
SERIES = ", ".join(f"{c} string" for c in DIMENSIONS)


def _weekly(spark, named):
    """Weekly rows that end on the last Saturday before the cutoff."""
    last = dt.date(2022, 5, 28)
    rows = [(*["x"] * 7, name, last - dt.timedelta(7 * (len(v) - 1 - i)), float(x)) for name, v in named.items() for i, x in enumerate(v)]
    return spark.createDataFrame(rows, f"{SERIES}, week_date date, units_sold double")


def test_coefficients_equal_numpy_and_dependent_predictors_are_left_out(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 3)) * [1, 1000, 0.01]
    x[:, 2] = 2 * x[:, 0] - x[:, 1]
    y = 3 + x[:, 0] - 0.5 * x[:, 1] + rng.normal(size=50)
    df = spark.createDataFrame([*[(*map(float, r), float(v)) for r, v in zip(x, y)], (None, 1.0, 1.0, 1.0)], "a double, b double, c double, y double")
    fit = solved(F.col("m"), 4)
    row = df.agg(product_sums([F.lit(1.0), F.col("a"), F.col("b"), F.col("c")], F.col("y")).alias("m")).select(*[coefficient(fit, i, 4) for i in range(4)], fit[4][4]).first()
    kept = np.column_stack([np.ones(50), x[:, :2]])
    want, rss, *_ = np.linalg.lstsq(kept, y, rcond=None)
    assert row[3] is None and np.allclose(row[:3], want) and row[4] == pytest.approx(rss[0])
