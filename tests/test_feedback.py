"""Returned rejects, missing access and permission changes on small made-up tables."""

import csv
import glob

from builders import ts, write_tables
from pyspark.sql import functions as F

from bulkload.plans import feedback, permission_changes
from bulkload.plans.classify import COPIES_TOGETHER

SERVICES, RESOURCES = [("claims", "Claims")], [("claims", "CASE", "Money")]
ROLES = [("[OWNER]", "RESOURCE", "PUBLIC", "ROLE_BASED")]


def grant(resource, mask, role="[OWNER]", name="Money"):
    return (resource, "USER", "u1", "", mask, "claims", name, "CASE", role)


def folder(spark, scratch, stored=(), **feeds):
    return write_tables(spark, f"{scratch}/tables", SERVICES, RESOURCES, ROLES, list(stored), feeds)


def test_rejects_return_as_csv_files_in_order(spark, scratch):
    odd = [("2", 'a "b", c', "u1", "[OWNER]"), ("1", " Nothing", "", None), ("1", "line\nbreak", "u1", "[OWNER]"), ("3", "Money", "u1", "x")]
    root = folder(
        spark, scratch,
        case=[("c1.csv", ts(1), [*odd, odd[1], ("4", "Money", "u1", "[OWNER]")]), ("c2.csv", ts(2), [("5", "Money", "u1", "[OWNER]")])],
        grant=[("g1.csv", ts(3), [grant(" 7 ", " 06 ", "x")]), ("g2.csv", ts(4), [grant("8", "many", "x")])],
    )
    found = feedback.return_rejects_as_csv(spark, root, f"{scratch}/out").collect()
    assert sorted((r.src_file, r.record_no, r.record, r.reason) for r in found) == [
        ("c1.csv", 1, '1, Nothing,"",', "missing"),
        ("c1.csv", 2, '1, Nothing,"",', "missing"),
        ("c1.csv", 3, '1,"line\nbreak",u1,[OWNER]', "unknown_resource"),
        ("c1.csv", 4, '2,"a ""b"", c",u1,[OWNER]', "unknown_resource"),
        ("c1.csv", 5, "3,Money,u1,x", "unknown_role"),
        ("g1.csv", 1, '7,USER,u1,"",6,claims,Money,CASE,x', "unknown_role"),
    ]
    (path,) = glob.glob(f"{scratch}/out/csv/src_file=c1.csv/part-*")
    with open(path, newline="") as file:
        assert list(csv.reader(file)) == [
            ["case_data_id", "case_type_id", "user_id", "case_role"],
            *[[x or "" for x in r] for r in (odd[1], odd[1], odd[2], odd[0], odd[3])],
        ]
    assert len(glob.glob(f"{scratch}/out/csv/src_file=*/part-*")) == 2


def test_copies_are_numbered_through_blocks_and_ranges(spark):
    n = COPIES_TOGETHER + 5
    rows = spark.createDataFrame([("f", None, 2), ("f", "b", n), ("f", "a", 1), ("g", "a", 1)], "src_file string, x string, n long")
    got = feedback.number_copies(rows, ["x"], "n").groupBy("src_file", "x").agg(F.min("record_no"), F.max("record_no"), F.count_distinct("record_no"))
    assert {tuple(r) for r in got.collect()} == {("f", None, 1, 2, 2), ("f", "a", 3, 3, 1), ("f", "b", 4, n + 3, n), ("g", "a", 1, 1, 1)}


def test_access_that_no_load_brought(spark, scratch):
    root = folder(
        spark, scratch,
        case=[("c1.csv", ts(1), [("1", "Money", "u1", "[OWNER]"), ("2", "Nothing", "u1", None), ("2", "Nothing", "u1", "[OWNER]")])],
        annotation=[("a1.csv", ts(4), [("d1", "USER", "u1", "a1", "READ", "Money"), ("d1", "USER", "u1", "a1", "READ", "Notes")])],
        grant=[
            ("g1.csv", ts(2), [grant("5", "2"), grant("6", "4", None)]),
            # Refused for its last row.
            ("g2.csv", ts(3), [grant(" 5", "02"), grant("6", " 4", None), grant("7", "+1"), grant("7", "1"), grant("8", "x")]),
        ],
    )
    found = feedback.access_missing_after_load(spark, root, f"{scratch}/out").collect()
    assert {(r.feed, *r.vals, r.rows, r.files, r.reason) for r in found} == {
        ("case", "2", "Nothing", "u1", None, 1, 1, "missing"),
        ("case", "2", "Nothing", "u1", "[OWNER]", 1, 1, "unknown_resource"),
        ("annotation", "d1", "USER", "u1", "a1", "READ", "Notes", 1, 1, "unknown_resource"),
        ("grant", *grant("7", "1"), 2, 1, "refused"),
        ("grant", *grant("8", "x"), 1, 1, "refused"),
    }
    report = spark.read.parquet(f"{scratch}/out/report").select("feed", "sent", "held", "missing").collect()
    assert {tuple(r) for r in report} == {("case", 3, 1, 2), ("annotation", 2, 1, 1), ("grant", 7, 4, 3)}


def test_newest_batch_decides_permissions(spark, scratch):
    new, old, tie = "grant-migration-050224-00001.csv", "grant-migration-040224-00001.csv", "grant-migration-050224-00002.csv"
    stored = [grant("1", 1), grant("2", 1), grant("2", 2), grant("3", 5, None), grant("3", 5, None), grant("6", 3), grant("9", 1), grant("9", 1)]
    root = folder(
        spark, scratch, stored,
        grant=[
            (new, ts(1), [grant("1", "2"), grant("2", "2"), grant("3", "6", None), grant("6", "1"), grant("6", "2"), grant("4", "8")]),
            # Uploaded later, but of an earlier day.
            (old, ts(2), [grant("1", "4"), grant("5", "1"), grant("5", "1"), grant("5", "1", "x")]),
            (tie, ts(1), [grant("4", "9")]),
            ("grant-migration-060224-00001.csv", ts(3), [grant("1", "x")]),
        ],
    )
    out = f"{scratch}/out"
    found = permission_changes.apply_permission_changes(spark, root, out).collect()
    assert {(r.resource_id, r.relationship, *r.old_masks, r.permissions, r.src_file) for r in found} == {
        ("1", "[OWNER]", 1, 2, new), ("2", "[OWNER]", 1, 2, 2, new), ("3", None, 5, 6, new), ("4", "[OWNER]", 9, tie), ("5", "[OWNER]", 1, old),
    }
    store = spark.read.parquet(f"{out}/store")
    assert sorted((r.resource_id, r.permissions) for r in store.collect()) == [
        ("1", 2), ("2", 2), ("3", 6), ("4", 9), ("5", 1), ("6", 3), ("9", 1), ("9", 1),
    ]
    history = spark.read.parquet(f"{out}/history").collect()
    assert sorted((r.resource_id, r.permissions) for r in history) == [("1", 1), ("2", 1), ("3", 5), ("3", 5)]
    assert sorted(r.permissions for r in spark.read.parquet(f"{out}/set_aside").collect()) == [1, 2]
    assert spark.read.parquet(f"{out}/refused_files").count() == 1
    assert permission_changes.apply_permission_changes(spark, root, f"{scratch}/again", store).count() == 0
