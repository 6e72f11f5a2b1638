"""Named jobs over a folder of sales tables.

Each job takes a session and the folder holding the Parquet tables
(``demand_long``, ``demand_wide``, ``event_calendar``, ``promo_weeks``) and
returns a DataFrame. The weekly jobs share one definition of the weekly
input: all rows before the forecast cutoff, missing units read as zero,
summed per series (the eight dimensions, null equal to null) and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS, MATERIAL_ENTITY, UNITS, WEEK
from demandkit.functions.text import strip_blanks
from demandkit.functions.transforms import box_cox, log_positive, round_half_even
from demandkit.operators import codes, decompose, dedup, differencing, distortions, events, hierarchy, history, intermittency, profile, promo, repair, reshape, smoothing, trailing, weekly, windows
from demandkit.session import work_path
from demandkit.sources import tables

# Weeks before this date are model input; later weeks are held out.
FORECAST_CUTOFF = "2022-06-01"


def _long(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "demand_long")


def _calendar(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "event_calendar")


def weekly_input(spark: SparkSession, folder: str, keys: list[str] = DIMENSIONS, count_rows: bool = False, together: list[str] | None = None) -> DataFrame:
    """The weekly series: rows before the cutoff, nulls as zero, summed per key and week.

    Whole series are in one partition each, or whatever else shares the values
    of ``together``, so that later steps need no other shuffle.
    """
    long = _long(spark, folder)
    if keys == DIMENSIONS:
        long = weekly.series_together(weekly.before(long, FORECAST_CUTOFF), long.count(), together or keys)
    return weekly.weekly_units(long, keys, cutoff=FORECAST_CUTOFF, count_rows=count_rows)


# Wide extract ---------------------------------------------------------------


def wide_extract_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """The wide extract as one typed row per row and week column.

    The long table is written to the shared folder and read back, and the
    failed conversions per week column are written beside it.
    """
    wide = tables.read_text_table(spark, folder, "demand_wide")
    out = work_path(spark, "wide_extract_to_long")
    tables.write_table(reshape.conversion_audit(wide).filter(F.col("failed") > 0), f"{out}/failed_conversions")
    tables.write_table(reshape.wide_to_long(wide), f"{out}/long")
    return spark.read.parquet(f"{out}/long")


def wide_conversion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Week cells holding text that is not a number, per week column."""
    return reshape.conversion_audit(tables.read_text_table(spark, folder, "demand_wide"))


def spreadsheet_to_long(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """A sales spreadsheet saved as CSV, as one typed row per row and week column.

    The long table is written to the shared folder and read back. Failed
    conversions are counted while it is written, in the same pass, and stored
    beside it as ``failed_conversions``, one row per week column.
    """
    sheet = tables.read_csv_text(spark, path, encoding=encoding, multi_line=True)
    out = work_path(spark, "spreadsheet_to_long")
    failures = reshape.failed_conversions(sheet)
    seen = Observation()
    observed = sheet.observe(seen, F.count(F.lit(1)).alias("rows"), *[n.alias(c) for c, n in failures.items()])
    tables.write_table(reshape.sheet_to_long(observed), f"{out}/long")
    report = [(c, seen.get[c]) for c in failures]
    tables.write_table(spark.createDataFrame(report, "week_text string, failed long"), f"{out}/failed_conversions")
    return spark.read.parquet(f"{out}/long")


def clean_series_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned series of the wide extract with their row counts."""
    return reshape.clean_series_keys(tables.read_text_table(spark, folder, "demand_wide"))


def wide_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the wide extract that occur more than once."""
    return reshape.duplicate_rows(tables.read_text_table(spark, folder, "demand_wide"))


# Versions and quality of the long table ---------------------------------------


def latest_load_per_week(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of every series week: the latest load wins."""
    return dedup.latest_load(_long(spark, folder))


def first_load_per_week(spark: SparkSession, folder: str) -> DataFrame:
    """First loaded row of every series week."""
    long = _long(spark, folder)
    return dedup.first_load(weekly.series_together(long, long.count()))


def repeated_series_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Series weeks with more than one row, and whether their values conflict."""
    long = _long(spark, folder)
    return dedup.repeated_keys(weekly.series_together(long, long.count()))


def nonnull_units(spark: SparkSession, folder: str) -> DataFrame:
    """The long table without rows whose units are missing."""
    return _long(spark, folder).filter(F.col(UNITS).isNotNull())


def null_counts_long(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values in every column of the long table."""
    return profile.null_counts(_long(spark, folder))


def dimension_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values and null rows of each dimension."""
    return profile.dimension_cardinality(_long(spark, folder))


def approx_partners_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct partners per corporate entity."""
    return profile.approx_distinct_per_group(_long(spark, folder), "corporate_entity", "partner", output="partners_estimate")


def material_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Material ids numbered 1, 2, 3 ... in ascending order."""
    return codes.consecutive_codes(_long(spark, folder), "material_id", "material_code")


# Calendars and events -----------------------------------------------------------


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event weeks replaced by last year's average; written and read back."""
    out = work_path(spark, "normalize_events")
    tables.write_table(events.normalize_events(_long(spark, folder), _calendar(spark, folder)), out)
    return spark.read.parquet(out)


def prior_year_event_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Average units per series over the weeks one year before each event."""
    return events.prior_year_baselines(_long(spark, folder), _calendar(spark, folder))


def event_replacement_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each event's baseline replaces."""
    return events.replacement_counts(_long(spark, folder), _calendar(spark, folder))


def event_unit_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Units each event added or cost at each corporate entity."""
    return events.unit_effects(_long(spark, folder), _calendar(spark, folder), "corporate_entity")


def weeks_changed_since_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks of the forecast input that were added or restated after the cutoff."""
    return dedup.changed_since(weekly.before(_long(spark, folder), FORECAST_CUTOFF), f"{FORECAST_CUTOFF}T00:00:00Z")


def append_new_load(spark: SparkSession, folder: str, since: str = "2022-06-01T00:00:00Z") -> DataFrame:
    """Rows and units of the weeks that a new load touches in the stored history.

    Rows loaded before ``since`` are the history, all others the load. It is
    appended twice, as after a failed run; the second time changes nothing.
    """
    long = _long(spark, folder)
    path = work_path(spark, "sales_history")
    known = F.coalesce(F.col("loaded_at") < F.lit(since).cast("timestamp"), F.lit(False))
    load = long.where(~known)
    history.append_load(long.where(known), path, "history")
    counted = tables.write_table(history.read_history(spark, path, long).groupBy(WEEK).agg(F.count("*").alias("rows_before")), work_path(spark, "rows_before"))
    for _ in range(2):
        history.append_load(load, path, "new load")
    # Unions instead of joins, so that a missing week date counts as a week too.
    after = history.read_history(spark, path, long).groupBy(WEEK).agg(F.count("*").alias("rows_after"), F.sum(F.coalesce(UNITS, F.lit(0))).alias("units_after"))
    added = load.groupBy(WEEK).agg(F.count("*").alias("rows_added"))
    parts = spark.read.parquet(counted).unionByName(added, True).unionByName(after, True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_before", "rows_added", "rows_after")]
    return parts.groupBy(WEEK).agg(*counts, F.sum("units_after").cast("decimal(28,4)").alias("units_after")).where("rows_added > 0")


def trailing_year_profile(spark: SparkSession, folder: str, by: str = "corporate_entity") -> DataFrame:
    """Partners with sales and typical weekly units of each customer entity over the past year.

    One summary per entity and week is stored. Weeks from the cutoff on are
    added to those before it without reading older rows again.
    """
    long = _long(spark, folder)
    path = work_path(spark, "week_summaries")
    old, new = (trailing.week_summaries(rows, by) for rows in (weekly.before(long, FORECAST_CUTOFF), long.where(F.col(WEEK) >= FORECAST_CUTOFF)))
    for summaries in (old, new):
        history.append_load(summaries, path, "summaries")
    return trailing.trailing_profiles(history.read_history(spark, path, new), by)


def fill_missing_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The long table with missing dimensions filled from the same partner or product.

    The repaired table is written and read back; rows that still lack a
    dimension are also written to a table of their own.
    """
    out = work_path(spark, "fill_missing_dimensions")
    tables.write_table(repair.fill_from_owner(_long(spark, folder)), f"{out}/repaired")
    repaired = spark.read.parquet(f"{out}/repaired")
    incomplete = F.greatest(*[F.col(c).isNull() for c in DIMENSIONS])
    tables.write_table(repaired.where(incomplete), f"{out}/incomplete")
    return repaired


def customer_product_units(spark: SparkSession, folder: str, customer: str = "SC_2040", product: str = "M_357") -> DataFrame:
    """Smoothed weekly units of one customer and product, ready to forecast.

    The event-normalized rows are split in two: all other customers' rows, a
    missing customer included, are written to a table of their own.
    """
    rows = events.normalize_events(_long(spark, folder), _calendar(spark, folder))
    rows = rows.withColumns({"corporate_entity": strip_blanks("corporate_entity"), "material_id": strip_blanks("material_id"), UNITS: F.coalesce(UNITS, F.lit(0.0))})
    own, others = reshape.split_rows(rows, F.col("corporate_entity") == customer)
    tables.write_table(others, work_path(spark, "other_customers"))
    wanted = weekly.before(own.filter(F.col("material_id") == product), FORECAST_CUTOFF)
    summed = wanted.groupBy(*MATERIAL_ENTITY, WEEK).agg(F.sum(UNITS).alias(UNITS))
    return windows.neighbor_average(summed, MATERIAL_ENTITY)


def event_calendar_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every calendar row; rows that are not usable are quarantined."""
    checked = events.validate_calendar(_calendar(spark, folder))
    out = work_path(spark, "event_calendar_validation")
    tables.write_table(checked, f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    tables.write_table(checked.filter(F.col("status") != "usable"), f"{out}/quarantine")
    return checked


def propose_calendar_events(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of distorted sales per customer entity, and whether the calendar has them."""
    current = dedup.latest_load(_long(spark, folder).where("corporate_entity IS NOT NULL"))
    return distortions.distorted_periods(weekly.weekly_units(current, ["corporate_entity"]), _calendar(spark, folder), "corporate_entity")


# Weekly series -----------------------------------------------------------------


def weekly_units_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Units per series and week before the cutoff, with the rows summed."""
    return weekly_input(spark, folder, count_rows=True)


def weekly_units_by_material_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Units per material, corporate entity and week before the cutoff."""
    return weekly_input(spark, folder, MATERIAL_ENTITY)


def weekly_units_total(spark: SparkSession, folder: str) -> DataFrame:
    """Units of all series per week before the cutoff."""
    return weekly_input(spark, folder, [])


def weighted_units_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Units-weighted average of units per material, entity and week."""
    long = weekly.before(_long(spark, folder), FORECAST_CUTOFF)
    return weekly.weighted_average(long, MATERIAL_ENTITY + [WEEK])


def smoothed_weekly_units(spark: SparkSession, folder: str) -> DataFrame:
    """Event-normalized weekly units per material and entity, neighbour-smoothed."""
    from demandkit.plans.pipelines import normalized_weekly

    return normalized_weekly(_long(spark, folder), _calendar(spark, folder), FORECAST_CUTOFF)


def neighbor_average(spark: SparkSession, folder: str) -> DataFrame:
    """Each series smoothed by the mean of its previous and next weeks."""
    return windows.neighbor_average(weekly_input(spark, folder))


def fill_week_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every Saturday between each series' first and last week."""
    return weekly.fill_week_gaps(weekly_input(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train, validation and test weeks of each series by position."""
    return windows.holdout_split(weekly_input(spark, folder))


def tail_weeks(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The last ``n`` weeks of every series."""
    return windows.tail_rows(weekly_input(spark, folder), n)


def rolling_stats_12(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 12-week mean and deviation of each series."""
    return windows.rolling_stats(weekly_input(spark, folder), window=12)


def rolling_mean_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week change of the trailing 12-week mean."""
    rolled = windows.rolling_stats(weekly_input(spark, folder), window=12, std=None)
    return windows.lag_difference(rolled, "rolling_mean").select(*DIMENSIONS, WEEK, "rolling_mean", "difference")


def series_row_position(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based week positions within each series."""
    return windows.row_position(weekly_input(spark, folder)).select(*DIMENSIONS, WEEK, "position", "series_rows")


def period_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasting period and sub-period of 52 weeks from 2019, period 1."""
    labelled = windows.add_period_labels(weekly_input(spark, folder), frequency=52, start_year=2019, start_period=1)
    return labelled.select(*DIMENSIONS, WEEK, "period", "sub_period")


def half_length_period(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate seasonal periods of half and a third of each series' length."""
    n = weekly_input(spark, folder).groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("n"))
    return n.select(
        *DIMENSIONS,
        F.col("n").cast("bigint"),
        round_half_even(F.col("n").cast("decimal(20,0)") / 2).alias("period_half"),
        round_half_even(F.col("n").cast("decimal(20,0)") / 3).alias("period_third"),
    )


def series_intermittency(spark: SparkSession, folder: str) -> DataFrame:
    """Zero share, mean interval between non-zero weeks and demand class of each series."""
    return intermittency.intermittency(weekly_input(spark, folder))


def croston_forecast(spark: SparkSession, folder: str, alpha: float = 0.1, horizon: int = 6) -> DataFrame:
    """Six-week Croston and SBA forecasts of every series with demand, for intermittent series."""
    return intermittency.croston(weekly_input(spark, folder), alpha=alpha, horizon=horizon)


def demand_shift_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose demand has moved away from its smoothed level."""
    long = _long(spark, folder)
    return smoothing.demand_shifts(weekly.weekly_units(weekly.series_together(long, long.count())), FORECAST_CUTOFF)


def differences_needed(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal and regular differences that each series needs before an ARIMA fit."""
    return differencing.differences_needed(weekly_input(spark, folder))


def customer_hierarchy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Six-week forecasts of every product at every customer level, written and read back."""
    out = work_path(spark, "customer_hierarchy_forecast")
    tables.write_table(hierarchy.hierarchy_forecasts(_long(spark, folder), FORECAST_CUTOFF), out)
    return spark.read.parquet(out)


def log_units(spark: SparkSession, folder: str) -> DataFrame:
    """Natural logarithm of positive weekly units."""
    return weekly_input(spark, folder).withColumn("log_units", log_positive(UNITS))


def box_cox_units(spark: SparkSession, folder: str, lam: float = 0.5) -> DataFrame:
    """Box-Cox transform of positive weekly units."""
    return weekly_input(spark, folder).withColumn("transformed", box_cox(UNITS, lam))


def weekly_series_export(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly series written as a header CSV folder and read back."""
    path = export_weekly_csv(spark, folder)
    schema = ", ".join([f"{k} string" for k in DIMENSIONS] + [f"{WEEK} date", f"{UNITS} decimal(28,4)"])
    return tables.read_csv_typed(spark, path, schema)


def export_weekly_csv(spark: SparkSession, folder: str) -> str:
    """Write the weekly series as a header CSV folder; returns its path."""
    # Decimals print with their full scale, so units come out with 4 places.
    w = weekly_input(spark, folder).select(*DIMENSIONS, WEEK, UNITS)
    return tables.write_csv(w, work_path(spark, "weekly_series_export"))


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The exported weekly CSV read back with inferred types."""
    path = export_weekly_csv(spark, folder)
    df = tables.read_csv_inferred(spark, path, date_columns=[WEEK], text_columns=DIMENSIONS)
    return df.select(*DIMENSIONS, WEEK, F.col(UNITS).cast("double"))


def promo_flags_by_series_week(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion flag, count and deepest discount of every series week."""
    promos = tables.read_table(spark, folder, "promo_weeks")
    flagged = promo.promo_flags(weekly_input(spark, folder, together=["partner", "material_id", WEEK]), promos)
    return flagged.select(*DIMENSIONS, WEEK, "on_promo", "promo_rows", "max_discount")


# Profiling ---------------------------------------------------------------------


def describe_units(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of weekly units per series."""
    return profile.describe(weekly_input(spark, folder), DIMENSIONS)


def field_summary_long(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column profile of the long table."""
    return profile.field_summary(_long(spark, folder), numeric=[UNITS])


def top_dimension_values(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent values of each dimension."""
    return profile.top_values(_long(spark, folder), DIMENSIONS, k=10)


def units_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin histogram of units per material."""
    return profile.histogram(_long(spark, folder), "material_id", UNITS, bins=10)


def units_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, total and mean units for every value of every dimension."""
    return profile.measure_by_dimension(_long(spark, folder), DIMENSIONS, UNITS)


def units_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of units per material on 50 points."""
    return profile.kernel_density(_long(spark, folder), "material_id", UNITS, points=50)


def sample_rows_for_profile(spark: SparkSession, folder: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A repeatable sample of rows of the long table."""
    return profile.sample_rows(_long(spark, folder), n, seed)


def seasonal_decompose_52(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, seasonal and residual of every series with a 52-week period."""
    return decompose.seasonal_decompose(weekly_input(spark, folder), DIMENSIONS, UNITS, period=52)
