"""Each query with reference SQL gives the same rows as DuckDB on the same tables."""

import os

import pytest

from compare import assert_same
from folders import data_dir
from demandkit.plans import model_queries, queries

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "demandkit", "plans", "sql")
NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def _query(name):
    return getattr(queries, name, None) or getattr(model_queries, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        sql = fh.read()
    assert_same(_query(name)(spark, folder), sql, folder)
