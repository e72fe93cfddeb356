"""Loads and streams shuffle rows no more often than they need, and count them without sorting. All rows are made up."""

import pytest

from bulkload import schemas as S
from bulkload.plans import loads, profiling
from bulkload.session import SHUFFLE_CLEANUP, free_shuffles
from bulkload.sources.tables import tables
from tests.builders import ts, write_tables


def grant(number, permissions="2", role="[OWNER]"):
    return (number, "USER", "u1", "", permissions, "claims", "Money", "CASE", role)


FILES = [
    ("grant-b.csv", ts(2), [grant("1"), grant("3"), grant("3")]),
    ("grant-a.csv", ts(1), [grant("1"), grant("2", role=None), grant("9", role="nobody")]),
    ("grant-c.csv", ts(3), [grant("2", role=None), grant("3"), grant("4")]),
]


@pytest.fixture()
def root(spark, scratch):
    lookups = [("claims", "Claims")], [("claims", "CASE", "Money")], [("[OWNER]", "RESOURCE", "PUBLIC", "ROLE_BASED")]
    return write_tables(spark, f"{scratch}/tables", *lookups, [], {"grant": FILES})


@pytest.fixture()
def landing(spark, scratch):
    for name, received, rows in FILES:
        landed = spark.createDataFrame([(*r, name, received) for r in rows], S.landed_schema(S.GRANT_COLUMNS))
        landed.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    return f"{scratch}/landing"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_outcomes_of_one_feed_follow_without_another_shuffle(spark, root):
    load = loads.plan_load(tables(spark, root), ("grant",))
    outcomes = load._classify("grant")
    assert "Exchange hashpartitioning" not in plan(outcomes)
    kept = {(r.src_file, r.resource_id): (r.already_present, r.rejected, r.accepted) for r in outcomes.collect()}
    assert kept == {
        ("grant-a.csv", "1"): (0, 0, 1), ("grant-a.csv", "2"): (0, 0, 1), ("grant-a.csv", "9"): (0, 1, 0),
        ("grant-b.csv", "1"): (1, 0, 0), ("grant-b.csv", "3"): (0, 0, 1),
        ("grant-c.csv", "2"): (1, 0, 0), ("grant-c.csv", "3"): (1, 0, 0), ("grant-c.csv", "4"): (0, 0, 1),
    }


def test_resent_rows_are_counted_without_a_join(spark, root):
    counts = profiling.cross_file_repeats(spark, root)
    assert "Join" not in plan(counts)
    assert {r.src_file: (r.rows, r.resent) for r in counts.collect()} == {
        "grant-a.csv": (3, 0), "grant-b.csv": (3, 1), "grant-c.csv": (3, 2)
    }


def test_feeds_loaded_together_keep_their_rows_in_place(spark, root, scratch):
    case = [("case-a.csv", ts(4), [("1", "Money", "u1", "[OWNER]"), ("5", "Money", "u1", "[OWNER]"), ("5", "Money", "u1", "nobody")])]
    lookups = [("claims", "Claims")], [("claims", "CASE", "Money")], [("[OWNER]", "RESOURCE", "PUBLIC", "ROLE_BASED")]
    both = write_tables(spark, f"{scratch}/both", *lookups, [], {"grant": FILES, "case": case})
    load = loads.plan_load(tables(spark, both), ("case", "grant"))
    outcomes = load._classify("case")
    assert "Exchange hashpartitioning" not in plan(outcomes)
    kept = {(r.case_data_id, r.case_role): (r.already_present, r.rejected, r.accepted) for r in outcomes.collect()}
    assert kept == {("1", "[OWNER]"): (1, 0, 0), ("5", "[OWNER]"): (0, 0, 1), ("5", "nobody"): (0, 1, 0)}


def test_shuffles_are_freed_until_the_last_of_several_jobs_ends(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    first, second = free_shuffles(spark), free_shuffles(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
    second.__exit__(None, None, None)
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == before
