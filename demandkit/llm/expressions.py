"""Small expression helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row.

    An expression used inside a lambda is otherwise computed anew for every
    element the lambda visits.
    """
    return F.transform(F.array(value), body)[0]


def literal_rows(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """A DataFrame of a few constant rows, planned without Python."""
    structs = [F.struct(*[F.lit(v).alias(k) for k, v in row.items()]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def free_name(columns: Iterable[str], wanted: str) -> str:
    """``wanted``, or the first variation that no column already bears."""
    taken, name = {c.lower() for c in columns}, wanted
    while name.lower() in taken:
        name = f"_{name}"
    return name


def hex_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
