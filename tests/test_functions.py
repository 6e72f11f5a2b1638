import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from demandkit.functions import  parse_plain_decimal, round_half_even, strip_blanks


def test_parse_plain_decimal(spark):
    # Spreadsheet cells as exported, including unparseable ones.
    cells = [" 1.23455 ", "", "1,234", "N/A", "-", "\t-7.5 ", "12.75", "1.99995", None, "0001"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_plain_decimal("c")).collect()]
    assert got == [Decimal("1.2346"), None, None, None, None, Decimal("-7.5000"), Decimal("12.7500"), Decimal("2.0000"), None, Decimal("1.0000")]


def test_round_half_even(spark):
    df = spark.createDataFrame([(100661,), (5,), (7,)], "n long")
    got = [r[0] for r in df.select(round_half_even(F.col("n").cast("decimal(20,0)") / 2)).collect()]
    assert got == [50330, 2, 4]


def test_strip_blanks_keeps_inner_text(spark):
    # Made-up dimension values with tabs, no-break and ideographic spaces.
    vals = ["\t M_1  ", "　a b\n", "   ", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(strip_blanks("v")).collect()] == ["M_1", "a b", "", None]
