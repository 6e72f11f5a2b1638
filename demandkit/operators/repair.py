"""Repair of missing dimensions from the other rows of the same owner."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.operators.joins import broadcast_if_small

#: The columns that a partner and a product determine.
OWNERS = {"partner": ["corporate_entity", "banner", "regional"], "material_id": ["package_size_name", "brand", "prod_category"]}


def fill_from_owner(df: DataFrame, owners: dict[str, list[str]] = OWNERS, count: str = "filled") -> DataFrame:
    """Fill nulls with the one value that all rows of the same owner share.

    Where an owner has no value or several, the null stays, as it does in rows
    without an owner. ``count`` tells how many values were filled in each row.
    """
    out = df
    for owner, columns in owners.items():
        bounds = [f(c).alias(f"_{name}_{c}") for c in columns for name, f in (("low", F.min), ("high", F.max))]
        known = df.where(F.col(owner).isNotNull()).groupBy(F.col(owner).alias(f"_{owner}")).agg(*bounds)
        only = [F.when(F.col(f"_low_{c}") == F.col(f"_high_{c}"), F.col(f"_low_{c}")).alias(f"_own_{c}") for c in columns]
        out = out.join(broadcast_if_small(known.select(f"_{owner}", *only)), F.col(owner) == F.col(f"_{owner}"), "left")
    fills = {c: F.coalesce(c, f"_own_{c}") for columns in owners.values() for c in columns}
    filled = [(F.col(c).isNull() & F.col(f"_own_{c}").isNotNull()).cast("int") for c in fills]
    return out.select(*[fills[c].alias(c) if c in fills else F.col(c) for c in df.columns], reduce(add, filled).alias(count))
