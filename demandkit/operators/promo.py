"""Promotion covariates per series week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.columns import WEEK


def promo_flags(weekly: DataFrame, promos: DataFrame, on: list[str] = ["partner", "material_id", WEEK]) -> DataFrame:
    """Mark each weekly row with the promotions of its partner, material and week.

    Promotions are aggregated to one row per key before the join, so repeats
    are counted once there and the join stays one-to-one.
    """
    per_key = promos.groupBy(*on).agg(
        F.count(F.lit(1)).alias("promo_rows"),
        F.max("discount_pct").alias("max_discount"),
    )
    joined = weekly.join(per_key, on, "left")
    return joined.withColumn("on_promo", F.when(F.col("promo_rows").isNotNull(), 1).otherwise(0)).withColumn(
        "promo_rows", F.coalesce(F.col("promo_rows"), F.lit(0)).cast("bigint")
    )
