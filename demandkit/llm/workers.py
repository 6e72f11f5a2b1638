"""Settings that operators with Python workers need."""

from __future__ import annotations

from pyspark.sql import SparkSession

from demandkit.session import ship_package

#: Bytes of a batch of rows handed to a worker. Texts vary from a few words to
#: megabytes, so rows alone don't bound a worker's memory.
BATCH_BYTES = 1 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Send the package to the workers and keep their batches small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
