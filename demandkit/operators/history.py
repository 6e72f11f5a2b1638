"""A stored sales history that takes loads, repeated ones included.

The history is a Parquet table with one folder per week and load. A load
replaces its own folders only, so loading it again after a failed run changes
nothing, and the files of other weeks and loads are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.columns import WEEK

LOAD = "load_name"


def append_load(load: DataFrame, path: str, name: str) -> None:
    """Add a load to the history at ``path``; ``name`` tells loads apart.

    All rows of the load stay, repeats included. Weeks are gathered before the
    write, and large ones are split, so that no week ends in many small files.
    """
    named = load.withColumn(LOAD, F.lit(name)).hint("rebalance", WEEK)
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(WEEK, LOAD).parquet(path)


def read_history(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored rows of all loads, with the columns and types of ``like``."""
    columns = ", ".join(f"`{name}` {kind}" for name, kind in like.dtypes)
    return spark.read.schema(f"{columns}, {LOAD} string").parquet(path).select(*like.columns)
