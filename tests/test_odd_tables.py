"""Jobs over the small copy of the tables with nulls, repeated rows and keys."""

import math
import os

import duckdb
import pytest

from tickloom.plans import feeds
from tickloom.sql import ORACLE_SQL
from .test_reference_sql import JOBS, TABLES, _rows


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES + ["feed_envelopes", "stock_frames", "crypto_frames"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(odd_dir, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_rows(spark, duck, odd_dir, name):
    df = JOBS[name](spark, odd_dir)
    cols = ", ".join('"' + c + '"' for c in df.columns)
    assert _rows(df.collect()) == _rows(duck.sql(f"SELECT {cols} FROM ({ORACLE_SQL[name]})").fetchall())


def _norm(t):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in t)
