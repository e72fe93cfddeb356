"""Small hand-made batches with known outcomes for each row, one file per feed.

Spaces, quotes and NULLs are deliberate: an empty unquoted CSV field is NULL (None
here), a quoted empty field is '' and padded values keep their spaces.
"""

import pytest
from pyspark.sql import functions as F

from builders import ts, write_tables
from bulkload import schemas as S
from bulkload.plans.batch import feed_batches
from bulkload.plans.loads import plan_load
from bulkload.plans.seeding import SeedRuns
from bulkload.sources.tables import tables

SERVICES = [("claims", "claims sample description")]
RESOURCES = [
    ("claims", "CASE", "claims"),
    ("appeals", "CASE", "appeals"),
    ("Archive", "CASE", "appeals"),
    ("Annotations", "ANNOTATION", "note"),
    ("Archive", "ANNOTATION", "stamp"),
]
ROLES = [("owner", "RESOURCE", "PUBLIC", "ROLE_BASED"), ("reviewer", "IDAM", "PUBLIC", "EXPLICIT")]
GRANTS = [
    ("c2", "USER", "u2", "/title", 6, "claims", "claims", "CASE", "owner"),
    ("d2", "USER", "u2", "a2", 3, "Annotations", "note", "ANNOTATION", None),
]

CASE_ROWS = [
    ("c1", "claims", "u1", "owner"),
    ("c1", "claims", "u1", "owner"),
    ("c1", "claims", "u1", "owner"),
    ("c2", "claims", "u2", "owner"),
    ("c3", "appeals", "u3", "reviewer"),
    ("c4", "claims", None, "owner"),
    ("c4", "claims", None, "owner"),
    ("c5", "permits", "u5", "owner"),
    ("c6", "claims", "u6", "guest"),
    ("c7", "claims", "", "owner"),
    ("c8", " claims", "u8", "owner"),
]
ANNOTATION_ROWS = [
    ("d1", "USER", "u1", "a1", "READ,UPDATE", "note"),
    ("d1", "USER", "u1", "a1", "READ,UPDATE", "note"),
    ("d1", "USER", "u1", "a1", "UPDATE,READ", "note"),
    ("d2", "USER", "u2", "a2", "CREATE READ", "note"),
    ("d3", "USER", "u3", "a3", "read", "note"),
    ("d4", "USER", "u4", "a4", "UNREAD DELETED", "note"),
    ("d5", "USER", "u5", "a5", None, "note"),
    ("d6", "USER", "u6", "a6", "READ", "sketch"),
    ("d7", "USER", "u7", "a7", "READ", "stamp"),
]
GRANT_ROWS = [
    ("d1", "USER", "u1", "a1", "2", "Annotations", "note", "ANNOTATION", None),
    (" d1 ", "USER", "u1 ", "a1", "2", "Annotations", " note", "ANNOTATION", None),
    ("d2", "USER", "u2", "a2", "3", "Annotations", "note", "ANNOTATION", None),
    ("d2", "USER", "u2", "a2", "7", "Annotations", "note", "ANNOTATION", None),
    ("d3", "USER", "u3", "a3", "2", "Annotations", "note", "ANNOTATION", "reviewer"),
    ("d3", "USER", "u3", "a3", " 6 ", "Annotations", "note", "ANNOTATION", "reviewer"),
    ("d4", "USER", "u4", "a4", "2", "Annotations", "stamp", "ANNOTATION", None),
    ("d5", "USER", "u5", "a5", "2", "Annotations", "note", "ANNOTATION", "guest"),
    ("d6", "USER", "u6", "a6", "2", "Annotations", "note", "ANNOTATION", " "),
    ("d7", "USER", "u7", None, "2", "Annotations", "note", "ANNOTATION", None),
    ("d8", "USER", "u8", "", "99", "Annotations", "note", "ANNOTATION", "owner"),
]

# read, file duplicates, already present, rejected, accepted, inserted, pre, post,
# duplicated keys, resource orphans, role orphans (violations appended anyway).
EXPECTED = {
    "case": (11, 2, 1, 5, 3, 4, 2, 6, 0, 0, 0),
    "annotation": (9, 1, 1, 2, 5, 4, 2, 6, 0, 1, 0),
    "grant": (11, 1, 1, 4, 5, 5, 2, 7, 1, 0, 0),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden"))
    feeds = {
        "case": [("case-migration-010124-00001.csv", ts(0), CASE_ROWS)],
        "annotation": [("annotation-migration-010124-00002.csv", ts(1), ANNOTATION_ROWS)],
        "grant": [("grant-migration-010124-00003.csv", ts(2), GRANT_ROWS)],
    }
    return write_tables(spark, path, SERVICES, RESOURCES, ROLES, GRANTS, feeds)


@pytest.mark.parametrize("feed", ["case", "annotation", "grant"])
def test_each_feed_loads_as_expected(spark, root, feed):
    load = plan_load(tables(spark, root), (feed,))
    r = load.report().collect()
    assert len(r) == 1
    got = tuple(
        r[0][c]
        for c in (
            "rows_read", "file_duplicates", "already_present", "rejected", "accepted", "inserted",
            "pre_count", "post_count", "duplicated_keys", "resource_orphans", "role_orphans",
        )
    )
    assert got == EXPECTED[feed]


@pytest.mark.parametrize("feed", ["case", "annotation", "grant"])
def test_file_alone_matches_upload_order_for_one_file(spark, root, feed):
    b = feed_batches(tables(spark, root), feed)
    c = b.classified().agg(*[F.sum(o) for o in ("file_duplicate", "already_present", "rejected", "accepted")]).first()
    assert tuple(c) == EXPECTED[feed][1:5]
    assert b.new_grants().count() == EXPECTED[feed][5]


def test_case_rows_outcomes(spark, root):
    c = {tuple(r[:5]): tuple(r[5:]) for r in feed_batches(tables(spark, root), "case").classified().select(
        "case_data_id", "case_type_id", "user_id", "case_role", "copies",
        "file_duplicate", "already_present", "rejected", "accepted").collect()}
    assert c[("c1", "claims", "u1", "owner", 3)] == (2, 0, 0, 1)
    assert c[("c2", "claims", "u2", "owner", 1)] == (0, 1, 0, 0)
    # NULL-holding copies are never duplicates: both are rejected.
    assert c[("c4", "claims", None, "owner", 2)] == (0, 0, 2, 0)
    assert c[("c7", "claims", "", "owner", 1)] == (0, 0, 0, 1)
    assert c[("c8", " claims", "u8", "owner", 1)] == (0, 0, 1, 0)


def test_case_row_yields_a_grant_per_resource_with_its_name(spark, root):
    grants = plan_load(tables(spark, root), ("case",)).appended().where("resource_id = 'c3'").collect()
    assert sorted(g.service_name for g in grants) == ["Archive", "appeals"]


def test_annotation_masks_collapse(spark, root):
    app = plan_load(tables(spark, root), ("annotation",)).appended()
    masks = {r.resource_id: r.permissions for r in app.collect()}
    assert masks == {"d1": 6, "d3": 0, "d4": 10, "d7": 2}


def test_grant_rejects_hold_trimmed_values(spark, root):
    rej = plan_load(tables(spark, root), ("grant",)).last_run_rejects("grant")
    rels = sorted((r.resource_id, r.relationship) for r in rej.collect())
    assert rels == [("d4", None), ("d5", "guest"), ("d6", ""), ("d7", None)]


def test_seeding_counts_and_conflicts(spark, root):
    t = tables(spark, root)
    expected = {"case": (3, 2, 2, ["reviewer"]), "annotation": (1, 2, None, []), "grant": (1, 1, 3, ["owner"])}
    for feed, (services, resources, roles, conflicts) in expected.items():
        runs = SeedRuns(t, feed)
        assert runs.new["services"].count() == services
        assert runs.new["resources"].count() == resources
        if roles is not None:
            assert runs.new["roles"].count() == roles
            blocked = runs.blocked_runs().count()
            assert blocked == (1 if conflicts else 0)
            # A conflict blocks every role of the run.
            assert runs.inserted()["roles"].count() == 0


def test_rerun_inserts_nothing(spark, root, scratch):
    t = tables(spark, root)
    loc = plan_load(t, ("grant",)).write(f"{scratch}/first")
    store = t.grants.unionByName(spark.read.parquet(loc["appended"]).select(*S.GRANT_COLUMNS))
    again = plan_load(t, ("grant",), store=store).report().first()
    assert again.inserted == 0
    assert again.rejected == EXPECTED["grant"][3]
    assert again.already_present == EXPECTED["grant"][2] + EXPECTED["grant"][4]
