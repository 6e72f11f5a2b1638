"""Table scans and sinks.

Parquet is the working format: scans prune columns and push filters into the
reader. CSV is supported for spreadsheet extracts (read as text, Latin-1, with
a header) and for handing weekly series to another tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


# Written and read alike, so that a CSV folder gives back the rows it was made from.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": '""',
    "nullValue": "\\N",
}


def read_csv_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder of ``write_csv`` with a known schema."""
    return spark.read.options(**CSV_OPTIONS | {"emptyValue": ""}).schema(schema).csv(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with every column as text, as a spreadsheet extract is."""
    df = read_table(spark, folder, name)
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def read_csv_text(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    encoding: str = "ISO-8859-1",
    header: bool = True,
    recursive: bool = False,
    ignore_errors: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited text with every column as a string.

    The header names the columns; nothing is inferred, so a later strict cast
    decides what is a number. Malformed lines stop the read unless
    ``ignore_errors`` is set. Quoted values may hold line breaks with
    ``multi_line``, which reads each file in one task.
    """
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("mode", "DROPMALFORMED" if ignore_errors else "FAILFAST")
        .option("recursiveFileLookup", recursive)
    )
    if header:
        # The header fixes the columns; read it with a one-line scan.
        names = reader.csv(path).columns
        schema = StructType([StructField(n, StringType(), True) for n in names])
        return reader.schema(schema).csv(path)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, date_columns: list[str] | None = None, text_columns: list[str] | None = None) -> DataFrame:
    """Read a header CSV with inferred column types and parsed date columns.

    ``text_columns`` stay as written, so that a code such as 0012 keeps its zeros.
    """
    reader = spark.read.options(**CSV_OPTIONS | {"emptyValue": ""})
    if text_columns:
        inferred = read_csv_inferred(spark, path, date_columns)
        types = {name: "string" if name in text_columns else kind for name, kind in inferred.dtypes}
        return reader.schema(", ".join(f"`{name}` {kind}" for name, kind in types.items())).csv(path)
    df = (
        reader.option("inferSchema", True)
        .option("preferDate", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    for c in date_columns or []:
        if dict(df.dtypes)[c] != "date":
            df = df.withColumn(c, F.to_date(F.col(c).cast("string"), "yyyy-MM-dd"))
    return df


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Store a result as Parquet for inspection or reuse; returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a header CSV folder, one file per partition; returns the path.

    Text survives as it is: edge spaces, line breaks, quotes and backslashes.
    Empty text is written as two quotes and null as ``\\N``, as databases export it.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).option("dateFormat", "yyyy-MM-dd").csv(path)
    return path
