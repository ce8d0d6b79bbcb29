"""Every query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import os

import duckdb
import pytest

from receiptlens.plans.sql import reference_sql

MODULES = ["brands", "star", "exports", "approx", "baskets", "summaries", "timelines", "habits"]


def _job(name):
    for mod in MODULES:
        m = importlib.import_module(f"receiptlens.plans.{mod}")
        fn = getattr(m, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_query_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    got = sorted((tuple(_norm(x) for x in r) for r in _job(name)(spark, base).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in _duck(base).execute(reference_sql()[name]).fetchall()), key=repr)
    assert got == want
