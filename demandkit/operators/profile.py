"""Profiling: missing values, cardinalities, summaries, distributions, samples.

Charts are represented by the numbers behind them. Every statistic is one
aggregation plan over the whole table; wide tables are turned long with
``unpivot`` so that one shuffle serves all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS, UNITS


def _long_values(df: DataFrame, columns: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Columns as (name, text value) rows; nulls kept."""
    return df.select([F.col(c).cast("string").alias(c) for c in columns]).unpivot([], columns, name, value)


def null_counts(df: DataFrame) -> DataFrame:
    """Rows where each column is null, with the table's row count."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns] + [F.count(F.lit(1)).alias("_rows")]
    one = df.agg(*aggs)
    return one.unpivot(["_rows"], df.columns, "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint"), F.col("_rows").cast("bigint").alias("rows")
    )


def dimension_cardinality(df: DataFrame, columns: list[str] = DIMENSIONS) -> DataFrame:
    """Exact distinct non-null values and null rows of each column.

    Distinct values come from a two-step aggregation over (column, value), so
    each step combines map-side.
    """
    vals = _long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return vals.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def approx_distinct_per_group(df: DataFrame, by: str, column: str, lg_config_k: int = 14, output: str = "estimate") -> DataFrame:
    """Estimated distinct non-null values of ``column`` per non-null ``by``.

    An HLL sketch with ``2^lg_config_k`` buckets (about 0.8% standard error
    at 14) is merged map-side. Small sets are held as exact hash coupons, so
    small counts come out exact.
    """
    rows = df.filter(F.col(by).isNotNull())
    agg = rows.groupBy(by).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_config_k)).alias(output))
    return agg.select(by, F.col(output).cast("double").alias(output))


def field_summary(df: DataFrame, numeric: list[str] | None = None) -> DataFrame:
    """Per column: Spark type, share of nulls, distinct values and ranges.

    Numeric statistics are given for ``numeric`` columns (default: numeric
    types) and character lengths for string columns.
    """
    types = dict(df.dtypes)
    if numeric is None:
        numeric = [c for c, t in df.dtypes if t.startswith(("decimal", "double", "float", "int", "bigint", "smallint"))]
    strings = [c for c, t in df.dtypes if t == "string"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d{i}"))
        if c in numeric:
            x = F.col(c).cast("double")
            aggs += [F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"), F.avg(x).alias(f"av{i}")]
        if c in strings:
            aggs += [F.min(F.length(c)).alias(f"ln{i}"), F.max(F.length(c)).alias(f"lx{i}")]
    one = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    null_i = F.lit(None).cast("int")
    rows = []
    for i, c in enumerate(df.columns):
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                (F.col(f"n{i}") / F.col("_rows")).cast("double").alias("null_share"),
                F.col(f"d{i}").cast("bigint").alias("distinct_values"),
                (F.col(f"mn{i}") if c in numeric else null_d).alias("numeric_min"),
                (F.col(f"mx{i}") if c in numeric else null_d).alias("numeric_max"),
                (F.col(f"av{i}") if c in numeric else null_d).alias("numeric_mean"),
                (F.col(f"ln{i}").cast("int") if c in strings else null_i).alias("min_length"),
                (F.col(f"lx{i}").cast("int") if c in strings else null_i).alias("max_length"),
            )
        )
    return one.select(F.inline(F.array(*rows)))


def top_values(df: DataFrame, columns: list[str] = DIMENSIONS, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` most frequent non-null values of each column; ties by value.

    Exact and parallel: values are counted, each column's values are split
    into hash buckets that rank independently, and only each bucket's top
    ``k`` reach the final ranking. A value in the overall top ``k`` is in its
    bucket's top ``k``, because every value's full count lies in one bucket.
    """
    counts = _long_values(df, columns).filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    order = [F.col("rows").desc(), F.col("value").asc()]
    bucketed = counts.withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(buckets)))
    w_bucket = Window.partitionBy("column_name", "_b").orderBy(*order)
    pre = bucketed.withColumn("_r", F.row_number().over(w_bucket)).filter(F.col("_r") <= k)
    w = Window.partitionBy("column_name").orderBy(*order)
    ranked = pre.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("column_name", "rank", "value", F.col("rows").cast("bigint"))


def histogram(df: DataFrame, by: str, value: str = UNITS, bins: int = 10) -> DataFrame:
    """Equal-width bins of ``value`` per group, empty bins included.

    ``lo`` and ``hi`` are each group's min and max; ``x`` falls in bin
    ``floor((x - lo) / (hi - lo) * bins) + 1`` with ``hi`` in the last bin,
    computed by exact integral division. A group with ``lo = hi`` has bin 1 only.
    """
    rows = df.filter(F.col(by).isNotNull() & F.col(value).isNotNull()).select(by, value)
    # Rows are first counted per distinct value (combined map-side), so only
    # distinct values, not every row of a hot group, meet the bounds in the join.
    values = rows.groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    bounds = values.groupBy(by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    exact = dict(rows.dtypes)[value].startswith(("decimal", "int", "bigint", "smallint", "tinyint"))
    scaled = (F.col(value) - F.col("_lo")) * bins
    index = F.expr(f"(({value} - _lo) * {bins}) div (_hi - _lo)") if exact else F.floor(scaled / (F.col("_hi") - F.col("_lo")))
    binned = values.join(bounds, by).select(
        by,
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
        .otherwise(F.least(index + 1, F.lit(bins)))
        .cast("int")
        .alias("bin"),
        "_c",
    )
    counts = binned.groupBy(by, "bin").agg(F.sum("_c").alias("rows"))
    grid = bounds.select(
        by,
        "_lo",
        "_hi",
        F.explode(F.when(F.col("_hi") == F.col("_lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    lo = F.col("_lo").cast("double")
    width = (F.col("_hi").cast("double") - lo) / bins
    out = grid.join(counts, [by, "bin"], "left").select(
        by,
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("_hi").cast("double")).otherwise(lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
    return out


def measure_by_dimension(df: DataFrame, columns: list[str] = DIMENSIONS, value: str = UNITS) -> DataFrame:
    """Row count, total and mean of ``value`` for every value of every column; null is a value."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns], F.col(value)).unpivot(
        [value], columns, "column_name", "value"
    )
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(value).alias("units_total"),
        F.avg(F.col(value).cast("double")).alias("units_mean"),
    )


def kernel_density(df: DataFrame, by: str, value: str = UNITS, points: int = 50) -> DataFrame:
    """Gaussian kernel density per group on an even grid from min to max.

    Bandwidth is Scott's rule ``s * n^(-1/5)``. Values are first counted per
    distinct value, so the grid evaluation runs once per distinct value and
    not per row; only groups with two or more values and positive deviation
    are reported.
    """
    rows = df.filter(F.col(by).isNotNull() & F.col(value).isNotNull()).select(by, F.col(value).cast("double").alias("_x"))
    stats = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("_x").alias("_s"),
        F.min("_x").alias("_mn"),
        F.max("_x").alias("_mx"),
    )
    stats = stats.filter((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2)))
    distinct = rows.groupBy(by, "_x").agg(F.count(F.lit(1)).alias("_c"))
    joined = distinct.join(stats, by)
    step = (F.col("_mx") - F.col("_mn")) / (points - 1)
    grid = joined.select(
        by, "_x", "_c", "_n", "_h", "_mn", "_mx", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).withColumn("x", F.when(F.col("point") == points - 1, F.col("_mx")).otherwise(F.col("_mn") + F.col("point") * step))
    u = (F.col("x") - F.col("_x")) / F.col("_h")
    kern = F.col("_c") * F.exp(-0.5 * u * u) / F.lit((2 * 3.141592653589793) ** 0.5)
    dens = grid.groupBy(by, "point", "x").agg((F.sum(kern) / F.first(F.col("_n") * F.col("_h"))).alias("density"))
    return dens.select(by, F.col("point").cast("int"), "x", "density")


def describe(df: DataFrame, keys: list[str], value: str = UNITS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per group.

    Quartiles interpolate linearly at position ``(count - 1) * p``.
    """
    x = F.col(value).cast("double")
    agg = df.groupBy(*keys).agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"),
        F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max(x).alias("max"),
    )
    return agg.select(
        *keys,
        F.col("count").cast("bigint"),
        "mean",
        "stddev",
        "min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "max",
    )


def sample_rows(df: DataFrame, n: int, seed: int, oversample: float = 2.0) -> DataFrame:
    """A repeatable sample of ``min(n, rows)`` rows.

    Rows are ranked by a seeded hash of their content and the ``n`` lowest
    kept, with the row itself breaking ties; the result depends only on the
    seed and the data, not on partitioning.

    A global sort-and-limit would send every input partition's best ``n``
    rows to one task. Instead the hash, read as a fraction in [0, 1), is
    first compared with a threshold that about ``oversample * n`` rows pass;
    only those are checkpointed and ranked. Every row below the threshold is
    kept, so the ``n`` lowest rows overall are among them whenever at least
    ``n`` pass; if fewer pass (rare), the threshold is raised and the filter
    repeated.
    """
    from demandkit.session import shared_dir

    total = df.count()
    if total == 0 or n <= 0:
        return df.limit(0)
    shared_dir(df.sparkSession)
    # 53 high bits of the 64-bit hash as a fraction, exact in a double.
    fraction = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in df.columns]), 11) / float(2**53)
    ranked = df.withColumn("_u", fraction)
    share = min(1.0, oversample * n / total + 1e-9)
    while True:
        kept = ranked.filter(F.col("_u") < share) if share < 1.0 else ranked
        kept = kept.checkpoint()
        if share >= 1.0 or kept.count() >= n:
            break
        share = min(1.0, share * 4)
    return kept.orderBy("_u", *df.columns).limit(n).drop("_u")
