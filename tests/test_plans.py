"""Plan shapes that matter at scale."""

from pyspark.sql import functions as F

from folders import data_dir
from demandkit.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_and_columns_reach_the_scan(spark):
    plan = _plan(queries.weekly_units_by_material_entity(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(week_date), LessThan(week_date,2022-06-01)]" in plan
    assert "ReadSchema: struct<material_id:string,corporate_entity:string,week_date:date,units_sold:decimal(18,4)>" in plan


def test_relational_jobs_stay_in_the_jvm(spark):
    jobs = (
        queries.normalize_events,
        queries.smoothed_weekly_units,
        queries.neighbor_average,
        queries.top_dimension_values,
        queries.series_intermittency,
        queries.croston_forecast,
        queries.units_histogram,
    )
    for job in jobs:
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_series_windows_are_partitioned(spark):
    for job in (queries.rolling_stats_12, queries.croston_forecast, queries.series_intermittency):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "SinglePartition" not in plan


def test_aggregation_is_partial_before_the_shuffle(spark):
    for job in (queries.latest_load_per_week, queries.first_load_per_week, queries.weeks_changed_since_cutoff):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "partial_m" in plan and "HashAggregate" in plan and "SortAggregate" not in plan


def test_event_matching_is_a_broadcast_equi_join(spark):
    from demandkit.operators import events
    from demandkit.sources import tables

    folder = data_dir("sf0.001")
    df = events.normalize_events(tables.read_table(spark, folder, "demand_long"), tables.read_table(spark, folder, "event_calendar"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_model_fits_run_on_arrow_batches(spark):
    from demandkit.columns import DIMENSIONS
    from demandkit.models import jobs

    df = jobs.adf_by_series(queries.weekly_input(spark, data_dir("sf0.001")), DIMENSIONS)
    plan = _plan(df)
    assert "MapInPandas" in plan or "PythonMapInArrow" in plan or "MapInArrow" in plan
    assert "BatchEvalPython" not in plan


def test_series_are_shuffled_once_into_parts_of_bounded_size(spark, monkeypatch):
    from demandkit.operators import weekly

    folder = data_dir("sf0.001")
    for job in (queries.rolling_stats_12, queries.half_length_period, queries.repeated_series_weeks):
        assert _plan(job(spark, folder)).count("Exchange") == 1
    few = queries.rolling_stats_12(spark, folder).rdd.getNumPartitions()
    monkeypatch.setattr(weekly, "ROWS_TOGETHER", 100)
    assert queries.rolling_stats_12(spark, folder).rdd.getNumPartitions() > few


def test_promotions_are_joined_without_a_second_shuffle_of_the_sales(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(queries.promo_flags_by_series_week(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    sales = plan[plan.index("SortMergeJoin") :]
    assert sales.count("Exchange") == 2


def test_backtest_sorts_series_once_and_fits_in_plain_columns(spark):
    from demandkit.plans import model_queries

    plan = _plan(model_queries.rolling_forecast_backtest(spark, data_dir("sf0.001")))
    assert plan.count("Exchange") == 1 and plan.count("+- Sort [") == 1 and "lambdafunction" not in plan


def test_decomposition_sorts_series_twice(spark):
    plan = _plan(queries.seasonal_decompose_52(spark, data_dir("sf0.001")))
    assert plan.count("Exchange") == 1 and plan.count("+- Sort [") == 2


def test_unit_root_tests_fill_their_partitions(spark):
    from demandkit.models import jobs

    series = F.explode(F.sequence(F.lit(1), F.lit(20))).alias("i")
    # Made-up series of 20 equal steps each.
    weekly = spark.range(1500).select(F.col("id").alias("key"), series).select("key", F.date_add(F.lit("2020-01-04").cast("date"), F.col("i") * 7).alias("week_date"), F.col("i").alias("units_sold"))
    tested = jobs.adf_by_series(weekly, ["key"])
    assert tested.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert tested.count() == 1500


def test_differences_pack_series_without_sorting_or_joining_them(spark):
    plan = _plan(queries.differences_needed(spark, data_dir("sf0.001")))
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Window" not in plan


def test_stationarity_report_packs_series_in_parts_of_bounded_size(spark, monkeypatch):
    from demandkit.models import jobs
    from demandkit.plans import model_queries

    test, tested = jobs.adf_by_series, []
    monkeypatch.setattr(jobs, "adf_by_series", lambda w, *args, **kwargs: tested.append(w) or test(w, *args, **kwargs))
    plan = _plan(model_queries.stationarity_report(spark, data_dir("sf0.001")))
    assert "REPARTITION_BY_NUM" in _plan(tested[0])
    assert "ShuffledHashJoin" in plan and "Window" not in plan and "Sort [" not in plan


def test_demand_shifts_shuffle_series_once_into_parts_of_bounded_size(spark, monkeypatch):
    from demandkit.operators import weekly

    folder = data_dir("sf0.001")
    assert _plan(queries.demand_shift_alerts(spark, folder)).count("Exchange") == 1
    few = queries.demand_shift_alerts(spark, folder).rdd.getNumPartitions()
    monkeypatch.setattr(weekly, "ROWS_TOGETHER", 100)
    assert queries.demand_shift_alerts(spark, folder).rdd.getNumPartitions() > few


def test_first_loads_are_found_in_parts_of_bounded_size(spark, monkeypatch):
    from demandkit.operators import weekly

    folder = data_dir("sf0.001")
    assert _plan(queries.first_load_per_week(spark, folder)).count("Exchange") == 1
    few = queries.first_load_per_week(spark, folder).rdd.getNumPartitions()
    monkeypatch.setattr(weekly, "ROWS_TOGETHER", 100)
    assert queries.first_load_per_week(spark, folder).rdd.getNumPartitions() > few
