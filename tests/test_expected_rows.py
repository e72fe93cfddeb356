"""Jobs on one small made-up folder, with the rows they must give written out by hand."""

import tempfile

import pytest
from builders import ts, write_tables

from bulkload.plans import batch, loads, seeding, store_review


def grant(resource, mask):
    return (resource, "USER", "u1", "", mask, "claims", "Money", "CASE", "[OWNER]")


@pytest.fixture(scope="module")
def root(spark):
    """One file a feed; the grant file repeats keys with other masks, the others misspell names."""
    return write_tables(
        spark, f"{tempfile.mkdtemp(prefix='bulkload-test-')}/tables",
        [("claims", "Claims")], [("claims", "CASE", "Money")], [("[OWNER]", "RESOURCE", "PUBLIC", "ROLE_BASED")],
        [grant("9", 1)],
        {
            "case": [("c1.csv", ts(1), [("1", "Money", "u1", "[OWNER]"), ("2", "money ", "u1", "[owner]")])],
            "grant": [("g1.csv", ts(2), [grant("5", "2"), grant("5", "4"), grant("9", "8")]), ("g2.csv", ts(3), [grant("5", "x")])],
            "annotation": [("a1.csv", ts(4), [("d1", "USER", "u1", "a1", "READ", "Notes")])],
        },
    )


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_masks_that_disagree_within_a_file(spark, root):
    assert rows(batch.permission_conflicts_in_feed(spark, root), "src_file", "resource_id", "masks") == [("g1.csv", "5", [2, 4])]


def test_violations_after_appending_a_file(spark, root):
    columns = ("src_file", "appended", "duplicated_keys", "new_duplicated_keys", "resource_orphans", "role_orphans")
    assert rows(batch.checked_append_grant_batch(spark, root), *columns) == [("g1.csv", 3, 2, 2, 0, 0), ("g2.csv", 0, 0, 0, 0, 0)]


def test_unknown_names_and_what_they_resemble(spark, root):
    columns = ("rows", "files", "near_match")
    assert rows(store_review.unknown_resource_names(spark, root), "feed", "name", *columns) == [
        ("annotation", "Notes", 1, 1, None), ("case", "money ", 1, 1, "Money"),
    ]
    assert rows(store_review.unknown_roles(spark, root), "feed", "role", *columns) == [("case", "[owner]", 1, 1, "[OWNER]")]


def test_rows_that_seeding_registers(spark, root):
    columns = ("src_file", "lookup", "name", "detail")
    assert rows(seeding.seed_case_feed(spark, root), *columns) == [
        ("c1.csv", "resources", "Money", "Money|CASE"),
        ("c1.csv", "resources", "money ", "money |CASE"),
        ("c1.csv", "roles", "[owner]", "RESOURCE|PUBLIC|ROLE_BASED"),
        ("c1.csv", "services", "Money", "Money sample description"),
        ("c1.csv", "services", "money ", "money  sample description"),
    ]
    assert rows(seeding.seed_annotation_feed(spark, root), *columns) == [
        ("a1.csv", "resources", "Notes", "Annotations|ANNOTATION"),
        ("a1.csv", "services", "Annotations", "Service for annotations"),
    ]
    # The role is stored with other attributes, so the file registers no role.
    assert rows(seeding.seed_grant_feed(spark, root), *columns) == [("g1.csv", "services", "claims", "Service for annotations")]
    assert rows(seeding.seed_report(spark, root), "src_file", "refused", "services", "resources", "roles") == [
        ("a1.csv", False, 1, 1, 0), ("c1.csv", False, 2, 2, 1), ("g1.csv", False, 1, 0, 0), ("g2.csv", True, 0, 0, 0),
    ]


def test_growth_of_the_store_by_feed(spark, root):
    columns = ("service_name", "before", "from_case", "from_annotation", "from_grant", "after")
    assert rows(loads.store_growth_by_service(spark, root), *columns) == [("claims", 1, 1, 0, 3, 5)]


def test_refused_files_and_last_rejects_are_written(spark, root, scratch):
    assert batch.stage_typed_grant_feed(spark, root, scratch).count() == 3
    assert rows(spark.read.parquet(f"{scratch}/refused_files"), "src_file", "column") == [("g2.csv", "permissions")]
    loads.rejects_after_last_run(spark, root, scratch)
    assert rows(spark.read.parquet(f"{scratch}/rejects"), "*") == [("2", "money ", "u1", "[owner]")]
