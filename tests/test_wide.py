"""The wide-extract audit: exact failure counts and valid examples."""

import duckdb

from folders import data_dir
from demandkit.plans import queries

FAILED_PER_COLUMN = """
SELECT name AS source_column, count(*) FILTER (WHERE cell IS NOT NULL AND trim(cell, ' \t') <> ''
    AND NOT regexp_full_match(trim(cell, ' \t'), '-?[0-9]+(\\.[0-9]+)?')) AS failed
FROM (UNPIVOT (SELECT * EXCLUDE (package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner)
      FROM read_parquet('{path}')) ON COLUMNS(*) INTO NAME name VALUE cell) GROUP BY name
"""

FAILING_TEXTS = """
SELECT name AS source_column, cell
FROM (UNPIVOT (SELECT * EXCLUDE (package_size_name, material_id, brand, prod_category, corporate_entity, banner, regional, partner)
      FROM read_parquet('{path}')) ON COLUMNS(*) INTO NAME name VALUE cell)
WHERE cell IS NOT NULL AND trim(cell, ' \t') <> '' AND NOT regexp_full_match(trim(cell, ' \t'), '-?[0-9]+(\\.[0-9]+)?')
"""


def test_conversion_audit_counts_and_examples(spark):
    for scale in ("odd", "sf0.01"):
        path = f"{data_dir(scale)}/demand_wide.parquet"
        got = {r.source_column: (r.failed, r.examples) for r in queries.wide_conversion_audit(spark, data_dir(scale)).collect()}
        want = dict(duckdb.sql(FAILED_PER_COLUMN.format(path=path)).fetchall())
        failing = {}
        for col, cell in duckdb.sql(FAILING_TEXTS.format(path=path)).fetchall():
            failing.setdefault(col, set()).add(cell)
        assert len(got) == 181 and set(got) == set(want)
        for col, (failed, examples) in got.items():
            assert failed == want[col]
            assert len(examples) == len(set(examples)) <= 10
            assert set(examples) <= failing.get(col, set())
            assert (len(examples) > 0) == (failed > 0)


def test_latin1_csv_extract_round_trips_as_text(spark):
    import tempfile

    from demandkit.sources.tables import read_csv_text

    # Made-up extract rows: a quoted comma, an embedded quote, Latin-1 letters,
    # blank and missing cells and an over-long partner name.
    rows = [
        ("PK_20", "m_329 ", "Société, Nord", 'say "hi"', "12", "1,234"),
        ("PK_20", "M_330", "Müller\tGmbH", "Ærø " + "x" * 300, " ", None),
        ("PK_21", "M_331", None, "", "-3.5", "N/A"),
    ]
    schema = "package_size_name string, material_id string, partner string, banner string, wk_2019_01_05 string, wk_2019_01_12 string"
    df = spark.createDataFrame(rows, schema)
    path = f"{tempfile.mkdtemp(prefix='demandkit-csv-')}/extract"
    df.coalesce(1).write.option("header", True).option("encoding", "ISO-8859-1").option("quote", '"').option("escape", '"').option("emptyValue", "").option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_csv_text(spark, path)
    assert back.columns == df.columns and all(t == "string" for _, t in back.dtypes)
    got = sorted((tuple(r) for r in back.collect()), key=str)
    # An empty field and a missing one both read back as null, as the extract's blank cells are.
    want = sorted((tuple(None if v == "" else v for v in r) for r in rows), key=str)
    assert got == want


def test_failing_texts_are_found_among_very_many(spark):
    from pyspark.sql import functions as F

    from demandkit.operators.reshape import conversion_audit

    # Made-up cells: a hundred thousand different texts that aren't numbers.
    wide = spark.range(100_000).select(F.lit("P").alias("partner"), F.concat(F.lit("n/a "), "id").alias("wk_2019_01_05"), F.lit("3").alias("wk_2019_01_12"))
    got = {r.source_column: (r.failed, len(set(r.examples))) for r in conversion_audit(wide, ["partner"]).collect()}
    assert got == {"wk_2019_01_05": (100_000, 10), "wk_2019_01_12": (0, 0)}


def test_number_before_a_line_break_is_no_number(spark):
    from demandkit.functions.text import parse_plain_decimal

    df = spark.createDataFrame([("12\n",), ("12",), (" 12\t",)], "cell string")
    assert [None if r[0] is None else float(r[0]) for r in df.select(parse_plain_decimal("cell")).collect()] == [None, 12.0, 12.0]


def test_csv_folder_gives_back_its_rows(spark):
    import tempfile

    from demandkit.sources.tables import read_csv_inferred, read_csv_typed, write_csv

    # Made-up values that plain CSV settings would change.
    rows = [(" edge ", 1.0), ("two\nlines", 2.0), ('say "hi"', 3.0), ("back\\slash", 4.0), ("", 5.0), (None, 6.0), ("0012", 7.0), ("a,b\t", 8.0), ('\\"', 9.0)]
    path = write_csv(spark.createDataFrame(rows, "code string, units double").coalesce(1), f"{tempfile.mkdtemp(prefix='demandkit-csv-')}/out")
    assert sorted(map(tuple, read_csv_typed(spark, path, "code string, units double").collect()), key=lambda r: r[1]) == rows
    numbers = [("0012", 7.0), ("7", 8.0)]
    path = write_csv(spark.createDataFrame(numbers, "code string, units double").coalesce(1), f"{tempfile.mkdtemp(prefix='demandkit-csv-')}/out")
    assert sorted(map(tuple, read_csv_inferred(spark, path, text_columns=["code"]).collect())) == numbers


def test_spreadsheets_are_read_as_saved(spark, tmp_path):
    from decimal import Decimal

    text = 'partner,brand,1/5/2019,01/12/2019\r\n" a ""b""\nc\\",\xe9?,12.34565, -7\t\r\n,"","1,234",N/A\r\n,"",,\r\n'
    (tmp_path / "sheet.csv").write_bytes(text.encode("latin-1"))
    got = queries.spreadsheet_to_long(spark, str(tmp_path / "sheet.csv"))
    rows = [(r.partner, r.brand, r.week_text, str(r.week_date), r.units_sold) for r in got.collect()]
    first = ' a "b"\nc\\', "\xe9?"
    want = [(*first, "1/5/2019", "2019-01-05", Decimal("12.3457")), (*first, "01/12/2019", "2019-01-12", Decimal(-7))]
    want += [(None, None, "1/5/2019", "2019-01-05", None), (None, None, "01/12/2019", "2019-01-12", None)] * 2
    assert sorted(rows, key=str) == sorted(want, key=str)
    report = spark.read.parquet(got.inputFiles()[0].rsplit("/", 2)[0] + "/failed_conversions")
    assert {r.week_text: r.failed for r in report.collect()} == {"1/5/2019": 1, "01/12/2019": 1}
