"""Queries checked against independently written DuckDB SQL over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from bulkload.plans import batch, profiling, repairs, seeding, store_review

TABLES = (
    "access_grants", "service_defs", "resource_defs", "role_defs",
    "case_feed", "annotation_feed", "grant_feed", "feed_lines",
)
MODULES = (store_review, profiling, batch, seeding, repairs)
CASES = [(m, name) for m in MODULES for name in m.REFERENCE_SQL]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def sf_root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def con(sf_root):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_root}/{t}.parquet')")
    return c


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_reference_sql(spark, con, sf_root, module, name):
    got = getattr(module, name)(spark, sf_root)
    want = con.execute(module.REFERENCE_SQL[name])
    cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    got_rows = [tuple(r[c] for c in cols) for r in got.collect()]
    assert _rows(got_rows) == _rows(want_rows)
