"""Forecasts for every level of the customer hierarchy that add up.

Each node is forecast by last year's units of the same week plus the mean
change over the year. That is linear in the units, so the forecasts of a
node's children add up to its own without a correction. A product's rows at one
customer of the highest level are shuffled together. Weekly units of all levels
below are summed there and compared with those a year earlier by a window, so
that neither sums nor pairs are shuffled again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.columns import UNITS, WEEK
from demandkit.operators.weekly import series_together, weekly_units

CUSTOMER_LEVELS = ["corporate_entity", "banner", "regional", "partner"]
YEAR = 364
#: Standard normal quantiles of 90% and 95% intervals.
WIDTHS = {"90": 1.644854, "95": 1.959964}


def _nodes(levels: list[str]) -> Column:
    """The customer nodes a row belongs to: each level with those above it, but for the highest, which all share."""
    own = [[F.col(c) if i <= depth else F.lit(None).cast("string") for i, c in enumerate(levels)] for depth in range(len(levels))]
    return F.array(*[F.struct(F.lit(name).alias("level"), *[v.alias(c) for v, c in zip(values[1:], levels[1:])]) for name, values in zip(levels, own)])


def _node_units(long: DataFrame, rows: int, product: str, levels: list[str]) -> list[DataFrame]:
    """Weekly units of every product, and of every customer node of it."""
    none = [F.lit(None).cast("string").alias(c) for c in levels]
    products = weekly_units(long, [product]).select(product, F.lit(product.removesuffix("_id")).alias("level"), *none, WEEK, UNITS)
    lowest = weekly_units(series_together(long, rows, [product, levels[0]]), [product, *levels])
    spread = lowest.select(product, levels[0], WEEK, UNITS, F.explode(_nodes(levels)).alias("node"))
    spread = spread.select(product, "node.level", levels[0], *[f"node.{c}" for c in levels[1:]], WEEK, UNITS)
    return [products, spread.groupBy(product, "level", *levels, WEEK).agg(F.sum(UNITS).alias(UNITS))]


def hierarchy_forecasts(long: DataFrame, cutoff: str, product: str = "material_id", levels: list[str] = CUSTOMER_LEVELS, horizon: int = 6) -> DataFrame:
    """``horizon`` weeks from ``cutoff`` for every node with rows before it.

    Missing units and weeks without rows count as zero; null values are nodes
    of their own. Intervals are null where fewer than two weeks have a
    counterpart a year earlier.
    """
    start, year = dt.date.fromisoformat(cutoff), dt.timedelta(YEAR)
    # As many dates as the calendar has weeks.
    counted = long.groupBy(WEEK).count().collect()
    weeks = {row[0] for row in counted if row[0]}
    paired = [w for w in weeks if w < start and w - year in weeks]
    saturday = start + dt.timedelta((5 - start.weekday()) % 7)
    ahead = [saturday + dt.timedelta(7 * k) for k in range(horizon)]

    node = [product, "level", *levels]
    dates = Window.partitionBy(*node).orderBy(F.unix_date(WEEK))
    year_ago = F.coalesce(F.first(UNITS).over(dates.rangeBetween(-YEAR, -YEAR)), F.lit(0))
    no_later = F.first(UNITS).over(dates.rangeBetween(YEAR, YEAR)).isNull()

    def summed(units: DataFrame) -> DataFrame:
        """One row per node: its changes over the year, and what the coming weeks need."""
        # A week without a row has a change too if there was one a year earlier: all of it is lost.
        lost = F.when(no_later & F.col(WEEK).isin([w - year for w in paired]), -F.col(UNITS).cast("double"))
        change = F.when(F.col(WEEK).isin(paired), (F.col(UNITS) - year_ago).cast("double"))
        changes = units.select(*node, WEEK, UNITS, change.alias("change"), lost.alias("lost"))
        future = [F.max(F.when(F.col(WEEK) == F.lit(day), F.col(UNITS))).alias(f"{c}_{k}") for k, at in enumerate(ahead) for c, day in (("units", at), ("year_ago", at - year))]
        total = F.sum(F.coalesce("change", F.lit(0.0)) + F.coalesce("lost", F.lit(0.0)))
        squares = F.sum(F.coalesce(F.col("change") * F.col("change"), F.lit(0.0)) + F.coalesce(F.col("lost") * F.col("lost"), F.lit(0.0)))
        known = F.max(F.col(WEEK) < F.lit(start))
        return changes.groupBy(*node).agg(known.alias("known"), total.alias("total"), squares.alias("squares"), *future).where("known")

    products, customers = _node_units(long, sum(row[1] for row in counted), product, levels)
    known = summed(products).unionByName(summed(customers))

    n = F.lit(float(len(paired)))
    mean = F.coalesce(F.try_divide("total", n), F.lit(0.0))
    variance = F.try_divide(F.greatest(F.col("squares") - F.col("total") * mean, F.lit(0.0)), n - 1)
    error = F.sqrt(F.when(n > 1, F.coalesce(variance, F.lit(0.0)) * (1 + F.try_divide(F.lit(1.0), n))))
    steps = [
        F.struct(
            F.lit(k + 1).alias("step"),
            F.lit(day).alias(WEEK),
            (F.coalesce(F.col(f"year_ago_{k}").cast("double"), F.lit(0.0)) + mean).alias("forecast"),
            F.col(f"units_{k}").cast("decimal(28,4)").alias("actual"),
        )
        for k, day in enumerate(ahead)
    ]
    out = known.select(*node, error.alias("error"), F.explode(F.array(*steps)).alias("s")).select(*node, "error", "s.*")
    high = [(F.col("forecast") + WIDTHS[w] * F.col("error")).alias(f"forecast_high_{w}") for w in ("95", "90")]
    low = [(F.col("forecast") - WIDTHS[w] * F.col("error")).alias(f"forecast_low_{w}") for w in ("90", "95")]
    return out.select(*node, "step", WEEK, "forecast", *high, *low, "actual")
