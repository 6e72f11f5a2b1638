"""Session helpers: building a session and naming shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "demandkit") -> SparkSession:
    """A session with the settings the operators assume: UTC, AQE, Arrow."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and intermediate tables.

    This is ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a private temporary folder is made and registered as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to the executors.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="demandkit-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/demandkit/{name}/{uuid.uuid4().hex}"


def fit_partitions(spark: SparkSession, items: int | None = None, per_partition: int = 64) -> int:
    """Partitions for CPU-bound per-series work.

    Adaptive execution coalesces by bytes, and packed series are small, so
    model fitting repartitions explicitly. With the number of series known,
    each partition gets about ``per_partition`` of them, so that the slowest
    tasks do not hold up the stage, however many partitions that takes;
    without it, two per core (or the shuffle partitions, if more).
    """
    cores = spark.sparkContext.defaultParallelism
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if items is None:
        return max(2 * cores, configured)
    wanted = -(-int(items) // per_partition)
    # Whole waves: a last wave with few tasks would leave most cores idle.
    wanted = -(-wanted // cores) * cores
    return max(1, wanted)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers from any directory.

    The package folder is zipped once per application and added with
    ``addPyFile``, which serves it to every executor.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="demandkit-pkg-"), "demandkit.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("demandkit", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
