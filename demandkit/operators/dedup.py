"""Versions of a series week: current value, first load, repeated keys.

Each is a single hash aggregation with map-side partial aggregation, so a hot
key is combined before the shuffle instead of collected in one task. Rows that
already lie together by series are grouped there, without another shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS, LOADED_AT, UNITS, WEEK

SERIES_WEEK = DIMENSIONS + [WEEK]


# A load time and its units as one number, ordered by time and then by units.
# Unlike a struct, a number can be updated in place, so the aggregation hashes
# its keys instead of sorting them. Null is 0 in either part, below all others.
_SHIFT = 10**18
_TIME_UNIT = Decimal(10**19)


def _pack_load() -> Column:
    units = (F.col(UNITS).cast("decimal(18,4)") * 10_000).cast("decimal(19,0)") + F.lit(_SHIFT)
    time = F.unix_micros(LOADED_AT) + F.lit(_SHIFT)
    return (F.coalesce(time, F.lit(0)).cast("decimal(19,0)") * F.lit(_TIME_UNIT) + F.coalesce(units, F.lit(0))).cast("decimal(38,0)")


def _units_of(packed: str) -> Column:
    units = F.nullif((F.col(packed) % F.lit(_TIME_UNIT)).cast("decimal(19,0)"), F.lit(0)) - F.lit(_SHIFT)
    return (units.cast("decimal(18,0)") * F.lit(Decimal("0.0001"))).cast("decimal(18,4)")


def _time_of(packed: str) -> Column:
    return F.timestamp_micros(F.nullif(F.call_function("div", F.col(packed), F.lit(_TIME_UNIT)), F.lit(0)) - F.lit(_SHIFT))


def latest_load(long: DataFrame, keys: list[str] = SERIES_WEEK) -> DataFrame:
    """The most recently loaded row per key; ties go to the larger units.

    Null is below any number, so a null value only wins a tie when every tied
    row is null. ``versions`` counts all rows of the key.
    """
    agg = long.groupBy(*keys).agg(F.max(_pack_load()).alias("_w"), F.count(F.lit(1)).alias("versions"))
    return agg.select(*keys, _units_of("_w").alias(UNITS), _time_of("_w").alias(LOADED_AT), "versions")


def first_load(long: DataFrame, keys: list[str] = SERIES_WEEK) -> DataFrame:
    """The earliest loaded row per key; ties go to the smaller units, null first."""
    agg = long.groupBy(*keys).agg(F.min(_pack_load()).alias("_w"))
    return agg.select(*keys, _units_of("_w").alias(UNITS), _time_of("_w").alias(LOADED_AT))


def repeated_keys(long: DataFrame, keys: list[str] = SERIES_WEEK, value: str = UNITS) -> DataFrame:
    """Keys with two or more rows, how many, and how many distinct values.

    Two aggregation steps: per key and value, then per key. Null is one value.
    """
    per_value = long.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_value.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
    )
    return per_key.filter(F.col("rows") >= 2).withColumn("conflicting", F.col("distinct_values") > 1)


def changed_since(long: DataFrame, moment: str, keys: list[str] = SERIES_WEEK) -> DataFrame:
    """Keys whose current value differs from the one known at a moment (UTC).

    Both states are read in one aggregation: the latest load of all, and the
    latest of those before ``moment``. Null equals null; ``change`` is 'added'
    where the earlier state has no such key, else 'restated'.
    """
    known = F.col(LOADED_AT) < F.lit(moment).cast("timestamp")
    both = long.groupBy(*keys).agg(F.max(_pack_load()).alias("_now"), F.max(F.when(known, _pack_load())).alias("_then"))
    units = both.select(*keys, _units_of("_then").alias("units_then"), _units_of("_now").alias("units_now"), F.when(F.col("_then").isNull(), "added").otherwise("restated").alias("change"))
    return units.where((F.col("change") == "added") | ~F.col("units_then").eqNullSafe(F.col("units_now")))
