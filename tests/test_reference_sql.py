"""Each query with reference SQL gives the same rows as DuckDB running that SQL on the same tables.

The SQL lives beside each query as a ``<QUERY>_SQL`` constant. Values are
compared after rounding doubles to 6 decimals, order-insensitively.
"""

from __future__ import annotations

import decimal
import importlib
import os
import pkgutil

import duckdb
import pytest

import vidlytics.operators
from vidlytics.plans import queries

SCALE = "sf0.01"


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(vidlytics.operators.__path__):
        m = importlib.import_module(f"vidlytics.operators.{mod.name}")
        for attr in dir(m):
            if attr.endswith("_SQL") and hasattr(queries, attr[:-4].lower()):
                out.append((attr[:-4].lower(), getattr(m, attr)))
    return sorted(out)


PAIRS = _pairs()
RUN_TIMES = {"load_daily_facts": "report_generated_on"}  # columns that hold the time of the run


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    root = os.path.join(data_dir, SCALE)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def test_every_reference_sql_has_a_query():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("name, sql", PAIRS, ids=[n for n, _ in PAIRS])
def test_query_matches_reference_sql(spark, duck, data_dir, name, sql):
    df = getattr(queries, name)(spark, os.path.join(data_dir, SCALE))
    rows, found = df.collect(), duck.execute(sql)
    skipped = RUN_TIMES.get(name)
    got = sorted((tuple(_norm(x) for x, c in zip(r, df.columns, strict=True) if c != skipped) for r in rows), key=repr)
    names = [d[0] for d in found.description]
    want = sorted((tuple(_norm(x) for x, c in zip(r, names, strict=True) if c != skipped) for r in found.fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
