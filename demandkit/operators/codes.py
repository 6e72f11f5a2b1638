"""Consecutive integer codes for categorical values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.session import shared_dir


def consecutive_codes(df: DataFrame, column: str, output: str = "code") -> DataFrame:
    """Number the distinct non-null values 1, 2, 3 ... in ascending order.

    The values are range-partitioned and sorted in parallel; each partition
    numbers its rows locally, and a running total of the per-partition counts
    (one row per partition) gives the offsets. No task sees more than its own
    range. The numbered values are checkpointed to the session's checkpoint
    folder, which must be set.
    """
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    ordered = values.repartitionByRange(column).sortWithinPartitions(column)
    tagged = ordered.withColumn("_id", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_id", 33)).withColumn("_pos", F.col("_id") - F.shiftleft("_part", 33))
    # Range bounds come from a sample, so a second evaluation could cut the
    # ranges differently; the numbered rows are written once and read twice.
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_offset")
    coded = tagged.join(F.broadcast(offsets), "_part")
    return coded.select(column, (F.col("_offset") + F.col("_pos") + 1).cast("int").alias(output))
