"""Loads without a rejected row, repeated appends, and the order of reject samples."""

import pytest
from builders import ts, write_tables

from bulkload import schemas as S
from bulkload.plans import batch, seeding
from bulkload.plans.loads import plan_load, run_load
from bulkload.sources.sinks import append_missing_grants
from bulkload.sources.tables import read_if_written, tables

RESOURCE = ("claims", "CASE", "Money")
ROLE = ("[OWNER]", "RESOURCE", "PUBLIC", "ROLE_BASED")


@pytest.fixture()
def clean(spark, scratch):
    """One case file with one valid row, and a grant file of rejected rows with masks 2 and 10."""
    bad = lambda mask: ("1", "USER", "u1", "", mask, "claims", "Nothing", "CASE", None)
    feeds = {
        "case": [("case-1.csv", ts(1), [("1", "Money", "u1", "[OWNER]")])],
        "grant": [("grant-1.csv", ts(1), [bad("2"), bad("10")]), ("grant-2.csv", ts(2), [bad("many")])],
    }
    return write_tables(spark, f"{scratch}/tables", [("claims", "Claims")], [RESOURCE], [ROLE], [], feeds)


def test_a_load_without_rejects_appends_to_its_store(spark, clean, scratch):
    out = f"{scratch}/run"
    assert run_load(spark, clean, ("case",), out).count() == 1
    rejects = spark.read.parquet(f"{out}/rejects/case")
    assert rejects.count() == 0 and set(S.CASE_COLUMNS) <= set(rejects.columns)
    assert spark.read.parquet(f"{out}/store").columns == list(S.GRANT_COLUMNS)
    assert spark.read.parquet(f"{out}/store").count() == 1


def test_a_repeated_append_adds_nothing(spark, clean, scratch):
    new = plan_load(tables(spark, clean), ("case",)).appended()
    for _ in range(2):
        append_missing_grants(new, f"{scratch}/store")
    assert spark.read.parquet(f"{scratch}/store").count() == 1


def test_only_a_missing_table_counts_as_empty(spark, scratch):
    with open(f"{scratch}/broken.parquet", "w") as file:
        file.write("no table")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_written(spark, f"{scratch}/broken.parquet", "a int").count()


def test_reject_samples_order_masks_as_text(spark, clean):
    rows = batch.sample_rejects(spark, clean).filter("src_file = 'grant-1.csv'").orderBy("rank").collect()
    assert [r.vals[4] for r in rows] == ["10", "2"]


def test_seed_reports_name_refused_files(spark, clean, scratch):
    seeding.SeedRuns(tables(spark, clean), "grant").write(f"{scratch}/seed")
    report = {r.src_file: (r.refused, r.reason) for r in spark.read.parquet(f"{scratch}/seed/report").collect()}
    assert report == {"grant-1.csv": (False, None), "grant-2.csv": (True, "permissions")}
