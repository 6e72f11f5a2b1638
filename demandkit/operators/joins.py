"""Join helpers: size-checked broadcasts and null-safe key joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side broadcast to every executor, in rows. Calendars and code
# tables are far below it; anything larger is joined by shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast after checking its row count.

    The count runs on the small side only. Beyond the limit the side is left
    to the planner, which shuffles it (with adaptive skew handling).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Key equality where null equals null, for keys that may be null."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key."""
    cond = null_safe_condition(left, right, keys)
    joined = left.join(right, cond, how)
    keep_right = how in ("right", "right_outer")
    picked = [
        (F.coalesce(left[k], right[k]) if how in ("full", "outer", "full_outer") else (right[k] if keep_right else left[k])).alias(k)
        for k in keys
    ]
    rest_left = [left[c] for c in left.columns if c not in keys]
    rest_right = [right[c] for c in right.columns if c not in keys]
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.select(*picked, *rest_left, *rest_right)
