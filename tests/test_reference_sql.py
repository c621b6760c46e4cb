"""Every report equals its DuckDB reference statement on the sf0.01 tables."""

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from ridescope.plans import analyses, charts, cleaning, exports, jobs
from ridescope.plans import sql as reference_sql
from ridescope.streaming import incremental

MODULES = (analyses, charts, cleaning, exports, incremental, jobs)


def _report(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for path in glob.glob(f"{sf001}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", reference_sql.report_names())
def test_report_matches_reference_sql(spark, sf001, duck, name):
    df = _report(name)(spark, sf001)
    got = Counter(tuple(_norm(x) for x in row) for row in df.collect())
    cur = duck.execute(reference_sql.reference_sql(name))
    want = Counter(tuple(_norm(x) for x in row) for row in cur.fetchall())
    assert df.columns == [d[0] for d in cur.description]
    assert got == want
