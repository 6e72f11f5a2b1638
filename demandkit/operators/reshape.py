"""Wide spreadsheet extracts: unpivot, conversion audit, key cleaning, copies."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.columns import DIMENSIONS, UNITS, WEEK, WEEK_COLUMN_PREFIX
from demandkit.functions.text import clean_text, cut_text, is_plain_number, parse_plain_decimal, trim_spaces_tabs
from demandkit.operators.joins import broadcast_if_small
from demandkit.session import shared_dir


def week_columns(wide: DataFrame, prefix: str = WEEK_COLUMN_PREFIX) -> list[str]:
    """Week columns, resolved from the frame at call time so new weeks are picked up."""
    return [c for c in wide.columns if c.startswith(prefix)]


def week_of_column(name_column) -> F.Column:
    """The Saturday named by a ``wk_YYYY_MM_DD`` column name."""
    return F.to_date(F.substring(name_column, len(WEEK_COLUMN_PREFIX) + 1, 10), "yyyy_MM_dd")


def unpivot_weeks(wide: DataFrame, keys: list[str] = DIMENSIONS) -> DataFrame:
    """One row per input row and week column: keys, ``source_column``, ``cell``.

    Empty cells stay as rows with a null cell.
    """
    return wide.unpivot(keys, week_columns(wide), "source_column", "cell")


def wide_to_long(wide: DataFrame, keys: list[str] = DIMENSIONS, field_length: int = 254) -> DataFrame:
    """Typed long table of a wide extract.

    Dimension values are kept as read, cut to the field length. ``units_sold``
    is the cell parsed as a plain decimal rounded half up to 4 places, null
    where the cell is empty or not a plain number.
    """
    cells = unpivot_weeks(wide, keys)
    return cells.select(
        *[cut_text(F.col(k), field_length).alias(k) for k in keys],
        week_of_column(F.col("source_column")).alias(WEEK),
        parse_plain_decimal(F.col("cell")).alias(UNITS),
    )


def conversion_audit(wide: DataFrame, keys: list[str] = DIMENSIONS, examples: int = 10) -> DataFrame:
    """Per week column: cells holding text that is not a plain number.

    Blank cells are not failures. ``examples`` lists up to that many distinct
    failing texts. Failing texts are counted once each, then ranked within
    hash buckets before they meet per column, so no task holds all of them.
    """
    cells = unpivot_weeks(wide, keys)
    trimmed = trim_spaces_tabs(F.col("cell"))
    failing = F.col("cell").isNotNull() & (trimmed != "") & ~is_plain_number(F.col("cell"))
    per_text = cells.select("source_column", F.when(failing, F.col("cell")).alias("text")).groupBy("source_column", "text").agg(F.count("text").alias("n"))
    bucket = F.pmod(F.xxhash64("text"), F.lit(64))
    in_bucket = Window.partitionBy("source_column", bucket).orderBy("text")
    ranked = per_text.withColumn("place", F.row_number().over(in_bucket))
    per_column = ranked.groupBy("source_column").agg(
        F.sum("n").cast("bigint").alias("failed"),
        F.array_sort(F.collect_list(F.when(F.col("place") <= int(examples) + 1, F.col("text")))).alias("texts"),
    )
    return per_column.select("source_column", "failed", F.slice("texts", 1, int(examples)).alias("examples"))


def is_sheet_date(name: str) -> bool:
    """Whether a spreadsheet's column header is a date, month/day/year."""
    return re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", name) is not None


def failed_conversions(sheet: DataFrame) -> dict[str, Column]:
    """For each week column, how many cells hold text that is not a plain number."""

    def fails(cell: Column) -> Column:
        return (trim_spaces_tabs(cell) != "") & ~is_plain_number(cell)

    return {c: F.count_if(fails(F.col(f"`{c}`"))) for c in sheet.columns if is_sheet_date(c)}


def sheet_to_long(sheet: DataFrame, field_length: int = 254) -> DataFrame:
    """Typed long table of a spreadsheet with one column per week, headed by its date.

    Columns without a date in the header are dimensions: their text is cut to
    the field length, and empty text is null. ``week_text`` is the header as
    read. A cell that is not a plain number gives null units.
    """
    weeks = [c for c in sheet.columns if is_sheet_date(c)]
    keys = [c for c in sheet.columns if c not in weeks]
    cells = sheet.unpivot([f"`{k}`" for k in keys], [f"`{c}`" for c in weeks], "week_text", "cell")
    return cells.select(
        *[F.nullif(cut_text(F.col(f"`{k}`"), field_length), F.lit("")).alias(k) for k in keys],
        "week_text",
        F.to_date("week_text", "M/d/yyyy").alias(WEEK),
        parse_plain_decimal(F.col("cell")).alias(UNITS),
    )


def clean_keys(df: DataFrame, keys: list[str] = DIMENSIONS, field_length: int = 254) -> DataFrame:
    """Dimension values cut to the field length and stripped of white space."""
    others = [c for c in df.columns if c not in keys]
    return df.select(*[clean_text(F.col(k), field_length).alias(k) for k in keys], *others)


def clean_series_keys(wide: DataFrame, keys: list[str] = DIMENSIONS) -> DataFrame:
    """Distinct cleaned series with the number of source rows behind each."""
    cleaned = wide.select(*[clean_text(F.col(k)).alias(k) for k in keys])
    return cleaned.groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows"))


def duplicate_rows(df: DataFrame, report: list[str] = DIMENSIONS) -> DataFrame:
    """Rows occurring more than once, compared on every column; null equals null.

    Hashes of the rows are counted first, so that only rows whose hash repeats
    are shuffled and compared in full.
    """
    shared_dir(df.sparkSession)
    row_hash = F.xxhash64(*df.columns)
    repeated = df.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").checkpoint()
    candidates = df.join(broadcast_if_small(repeated), row_hash == F.col("_hash"), "left_semi")
    counted = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") >= 2).select(*report, "copies")


def split_rows(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """The rows that meet a condition, and all others; unknown counts as not met."""
    met = F.coalesce(condition, F.lit(False))
    return df.filter(met), df.filter(~met)
