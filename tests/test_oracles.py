"""Every job with a DuckDB statement must return the statement's rows on the smallest tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from touchline.plans import batch
from touchline.plans.oracles import jobs_with_statements, statement

TABLES = ("match_results", "feed_payloads", "schedule_rows", "quotes", "team_aliases")


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame):
    return [tuple(_norm(v) for v in rec) for rec in df.astype(object).itertuples(index=False)]


def _equal(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-9 * (1 + abs(float(b)))
    if isinstance(a, dt.date) and not isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return dt.datetime.combine(a, dt.time()) == b
    if isinstance(b, dt.date) and not isinstance(b, dt.datetime) and isinstance(a, dt.datetime):
        return dt.datetime.combine(b, dt.time()) == a
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


@pytest.mark.parametrize("job", jobs_with_statements())
def test_job_matches_statement(spark, duck, small_dir, job):
    expected = duck.execute(statement(job)).df()
    got = getattr(batch, job)(spark, small_dir).toPandas()
    assert list(got.columns) == list(expected.columns)
    g = sorted(_rows(got), key=_key)
    e = sorted(_rows(expected), key=_key)
    assert len(g) == len(e)
    for rg, re_ in zip(g, e):
        assert all(_equal(a, b) for a, b in zip(rg, re_)), (rg, re_)
