"""Profiling jobs whose results are estimates or samples, checked against exact answers."""

from pyspark.sql import functions as F

from folders import data_dir
from demandkit.operators.profile import approx_distinct_per_group, sample_rows
from demandkit.plans import queries


def test_partner_estimates_are_exact_when_small_and_close_when_large(spark):
    rows = spark.range(50_000).select(F.lit("big").alias("corporate_entity"), F.concat(F.lit("P"), F.col("id").cast("string")).alias("partner"))
    small = spark.range(300).select(F.lit("small").alias("corporate_entity"), (F.col("id") % 100).cast("string").alias("partner"))
    odd = spark.createDataFrame([("small", None), (None, "X"), ("tiny", "A"), ("tiny", "A")], "corporate_entity string, partner string")
    got = dict(approx_distinct_per_group(rows.unionByName(small).unionByName(odd), "corporate_entity", "partner").collect())
    assert got["small"] == 100 and got["tiny"] == 1 and None not in got
    assert abs(got["big"] - 50_000) / 50_000 < 0.05


def test_partner_estimates_match_exact_counts_on_the_tables(spark):
    for scale in ("odd", "sf0.01"):
        folder = data_dir(scale)
        est = dict(queries.approx_partners_per_entity(spark, folder).collect())
        long = spark.read.parquet(f"{folder}/demand_long.parquet").filter(F.col("corporate_entity").isNotNull())
        exact = dict(long.groupBy("corporate_entity").agg(F.countDistinct("partner")).collect())
        assert set(est) == set(exact)
        for k, n in exact.items():
            assert est[k] == n if n <= 100 else abs(est[k] - n) <= 0.05 * n


def test_sample_is_repeatable_whole_rows_and_independent_of_partitioning(spark):
    long = spark.read.parquet(f"{data_dir('odd')}/demand_long.parquet")
    a = sample_rows(long, 500, seed=7).collect()
    b = sample_rows(long.repartition(13), 500, seed=7).collect()
    assert len(a) == 500 and sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    # Every sampled row is an input row, and none appears more often than in the input.
    counts = {tuple(r): n for *r, n in long.groupBy(*long.columns).count().collect()}
    picked = {}
    for r in a:
        picked[tuple(r)] = picked.get(tuple(r), 0) + 1
    assert all(counts.get(k, 0) >= n for k, n in picked.items())
    assert sample_rows(long.limit(10), 500, seed=7).count() == 10


def test_sample_threshold_gives_the_same_rows_as_a_full_sort(spark):
    long = spark.read.parquet(f"{data_dir('odd')}/demand_long.parquet")
    # A tiny oversample lets too few rows pass the first threshold, forcing the retry.
    retried = sample_rows(long, 500, seed=11, oversample=0.5).collect()
    # An oversample this large keeps every row, so the ranking is a plain full sort.
    full = sample_rows(long, 500, seed=11, oversample=1e9).collect()
    assert sorted(map(tuple, retried), key=str) == sorted(map(tuple, full), key=str)
