"""Event normalization: replace distorted weeks by last year's average.

An event is a named period. It affects whole US weeks: a sales row of year
``Y`` matches an event when ``Y`` equals both the start's and the end's
calendar year minus one and the row's week lies from the start's week to the
end's week. Events that cross New Year therefore never match, unnamed events
are ignored and reversed periods cover no week.

The calendar is exploded into its (name, year, week) cells once. That turns
the range condition into an equality on (year, week) against a small,
size-checked broadcast table, so the sales table is never shuffled for the
match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS, UNITS, WEEK
from demandkit.functions.weeks import us_week
from demandkit.operators.joins import broadcast_if_small


def event_weeks(events: DataFrame, split_years: bool = False) -> DataFrame:
    """Distinct (event_name, base_year, week) cells of the usable named events.

    ``base_year`` is the year of the sales rows the event's baseline comes
    from: one year before the event. By default an event crossing New Year
    has no cell. With ``split_years`` it is cut at each New Year and every
    piece matches in its own year.
    """
    named = events.filter(F.col("event_name").isNotNull())
    if split_years:
        years = F.explode(F.sequence(F.year("start_date"), F.year("end_date"))).alias("_y")
        pieces = named.filter(F.col("end_date") >= F.col("start_date")).select("event_name", "start_date", "end_date", years)
        named = pieces.select(
            "event_name",
            F.greatest(F.col("start_date"), F.make_date(F.col("_y"), F.lit(1), F.lit(1))).alias("start_date"),
            F.least(F.col("end_date"), F.make_date(F.col("_y"), F.lit(12), F.lit(31))).alias("end_date"),
        )
    e = named.select(
        "event_name",
        F.year("start_date").alias("_sy"),
        F.year("end_date").alias("_ey"),
        us_week(F.col("start_date")).alias("_sw"),
        us_week(F.col("end_date")).alias("_ew"),
    )
    e = e.filter((F.col("_sy") == F.col("_ey")) & (F.col("_sw") <= F.col("_ew")))
    cells = e.select(
        "event_name",
        (F.col("_sy") - 1).alias("base_year"),
        F.explode(F.sequence(F.col("_sw"), F.col("_ew"))).alias("week"),
    )
    return cells.distinct()


def with_week_year(long: DataFrame) -> DataFrame:
    """Add the US ``week`` and calendar ``year`` of each row's week date."""
    return long.withColumn("week", us_week(F.col(WEEK))).withColumn("year", F.year(WEEK).cast("int"))


def matched_rows(long: DataFrame, events: DataFrame, split_years: bool = False, by_event: bool = True) -> DataFrame:
    """Sales rows tagged with each event one year after them, by equality on (year, week).

    Without ``by_event`` a row is matched once however many events share its
    week, and carries no event name.
    """
    cells = event_weeks(events, split_years)
    if not by_event:
        cells = cells.select("base_year", "week").distinct()
    cells = broadcast_if_small(cells)
    tagged = with_week_year(long)
    names = [cells["event_name"]] if by_event else []
    return tagged.join(cells, (tagged["year"] == cells["base_year"]) & (tagged["week"] == cells["week"])).select(tagged["*"], *names)


def prior_year_baselines(
    long: DataFrame,
    events: DataFrame,
    keys: list[str] = DIMENSIONS,
    value: str = UNITS,
    split_years: bool = False,
    by_event: bool = True,
) -> DataFrame:
    """Mean of non-null units per series, week, year and event over matched rows.

    ``year`` is the year of the averaged rows; the baseline applies to the
    same week one year later. ``matched_rows`` counts the rows, repeats
    included. Null keys group together. Without ``by_event`` there is one
    baseline per series, week and year, whatever events share the week.
    """
    m = matched_rows(long, events, split_years, by_event)
    group = [*keys, "week", "year"] + (["event_name"] if by_event else [])
    return m.groupBy(*group).agg(
        F.avg(F.col(value).cast("double")).alias("baseline"),
        F.count(F.lit(1)).alias("matched_rows"),
    )


def _target_cells(events: DataFrame, split_years: bool = False) -> DataFrame:
    """Distinct (year, week) pairs whose rows may be replaced."""
    cells = event_weeks(events, split_years)
    return cells.select((F.col("base_year") + 1).alias("_ty"), F.col("week").alias("_tw")).distinct()


def _split_candidates(long: DataFrame, events: DataFrame, split_years: bool = False) -> tuple[DataFrame, DataFrame]:
    """Rows in a week some baseline could replace, and all other rows.

    Both sides come from a broadcast semi or anti join, so only candidate
    rows take part in the shuffle join with the baselines.
    """
    cells = broadcast_if_small(_target_cells(events, split_years))
    tagged = with_week_year(long)
    cond = (tagged["year"] == cells["_ty"]) & (tagged["week"] == cells["_tw"])
    return tagged.join(cells, cond, "left_semi"), tagged.join(cells, cond, "left_anti")


def normalize_events(
    long: DataFrame,
    events: DataFrame,
    keys: list[str] = DIMENSIONS,
    value: str = UNITS,
    split_years: bool = False,
    on_overlap: str = "repeat",
) -> DataFrame:
    """Replace event weeks by the same week's average one year earlier.

    Every row comes out once per baseline of the same series (null keys never
    match), week and previous year, or once if there is none; its value is
    the baseline when that is not null, else the original. Overlapping events
    with different names thus repeat rows. Baselines use raw values, so
    events in consecutive years do not chain. Other columns are dropped; the
    value becomes a double.

    ``on_overlap='collapse'`` keeps every row once instead: its baseline is
    the mean over the prior-year rows of all events sharing the week.
    ``split_years`` lets events that cross New Year match piecewise.
    """
    if on_overlap not in ("repeat", "collapse"):
        raise ValueError(f"on_overlap must be 'repeat' or 'collapse', not {on_overlap!r}")
    base = prior_year_baselines(long, events, keys, value, split_years, by_event=on_overlap == "repeat")
    base = base.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col("week").alias("_b_week"), F.col("year").alias("_b_year"), "baseline")
    candidates, others = _split_candidates(long.select(*keys, WEEK, value), events, split_years)
    cond = None
    for k in keys:
        c = candidates[k] == base[f"_b_{k}"]
        cond = c if cond is None else cond & c
    cond = cond & (candidates["week"] == base["_b_week"]) & (candidates["year"] == base["_b_year"] + 1)
    replaced = candidates.join(base, cond, "left").select(
        *[candidates[k] for k in keys],
        candidates[WEEK],
        F.coalesce(base["baseline"], candidates[value].cast("double")).alias(value),
    )
    untouched = others.select(*keys, WEEK, F.col(value).cast("double").alias(value))
    return untouched.unionByName(replaced)


def replacement_counts(long: DataFrame, events: DataFrame, keys: list[str] = DIMENSIONS, value: str = UNITS) -> DataFrame:
    """Per distinct event name: rows the normalization replaces with its baseline.

    A row is replaced by an event when a non-null baseline of that event
    exists for its series (no null key), week and previous year. Names never
    matched report zero.
    """
    base = prior_year_baselines(long, events, keys, value).filter(F.col("baseline").isNotNull())
    for k in keys:
        base = base.filter(F.col(k).isNotNull())
    base = base.select(*keys, "week", (F.col("year") + 1).alias("year"), "event_name")
    candidates, _ = _split_candidates(long.select(*keys, WEEK), events)
    hits = candidates.join(base, keys + ["week", "year"]).groupBy("event_name").agg(F.count(F.lit(1)).alias("rows_replaced"))
    names = events.filter(F.col("event_name").isNotNull()).select("event_name").distinct()
    return names.join(hits, "event_name", "left").select(
        "event_name", F.coalesce(F.col("rows_replaced"), F.lit(0)).cast("bigint").alias("rows_replaced")
    )


def unit_effects(long: DataFrame, events: DataFrame, by: str, keys: list[str] = DIMENSIONS, value: str = UNITS) -> DataFrame:
    """Units of event weeks against the same weeks a year earlier, per ``by``.

    Only rows whose series has a baseline and no null key take part; a week
    under two event names counts for both.
    """
    base = prior_year_baselines(long, events, keys, value).filter(F.col("baseline").isNotNull()).dropna(subset=keys)
    base = base.select(*keys, "week", (F.col("year") + 1).alias("year"), "event_name", "baseline")
    candidates, _ = _split_candidates(long.select(*keys, WEEK, value), events)
    sums = candidates.join(base, [*keys, "week", "year"]).groupBy("event_name", F.col("year").alias("event_year"), by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col(value), F.lit(0))).cast("decimal(28,4)").alias("actual_units"),
        F.sum("baseline").alias("expected_units"),
    )
    return sums.withColumn("unit_effect", F.round(F.col("actual_units").cast("double") - F.col("expected_units"), 4))


def validate_calendar(events: DataFrame) -> DataFrame:
    """Status of every distinct calendar row and whether usable rows overlap.

    Status is the first that applies: 'unnamed', 'reversed' (ends before it
    starts), 'crosses_year', else 'usable'. A usable row overlaps when another
    distinct usable row of the same year shares a US week with it; this is
    found by counting rows per (year, week) cell, never by pairing rows.
    """
    cols = ["event_name", "start_date", "end_date"]
    distinct = events.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    status = (
        F.when(F.col("event_name").isNull(), "unnamed")
        .when(F.col("end_date") < F.col("start_date"), "reversed")
        .when(F.year("start_date") != F.year("end_date"), "crosses_year")
        .otherwise("usable")
    )
    rows = distinct.withColumn("status", status)
    usable = rows.filter(F.col("status") == "usable")
    cells = usable.select(
        *cols,
        F.year("start_date").alias("_y"),
        F.explode(F.sequence(us_week(F.col("start_date")), us_week(F.col("end_date")))).alias("_w"),
    )
    shared = cells.groupBy("_y", "_w").agg(F.count(F.lit(1)).alias("_rows_in_cell"))
    flagged = cells.join(shared, ["_y", "_w"]).groupBy(*cols).agg(F.max(F.col("_rows_in_cell") > 1).alias("overlaps"))
    out = rows.join(flagged, cols, "left").select(*cols, "copies", "status", F.coalesce("overlaps", F.lit(False)).alias("overlaps"))
    return out
