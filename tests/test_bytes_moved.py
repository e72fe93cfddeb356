"""Loads move and compare no more bytes than they need. All ids and rows are made up."""

import pytest
from builders import ts, write_tables
from pyspark.sql import functions as F

from bulkload.functions import text as TX
from bulkload.plans import feedback, loads, permission_changes, risk, upload_order
from bulkload.sources.tables import tables

LOOKUPS = [("claims", "Claims")], [("claims", "CASE", "Money")], [("[OWNER]", "RESOURCE", "PUBLIC", "ROLE_BASED")]
USER = "0a1b2c3d-0000-4000-8000-00000000000f"


def grant(number, permissions="2", role="[OWNER]"):
    return (number, "USER", USER, "", permissions, "claims", "Money", "CASE", role)


@pytest.fixture()
def root(spark, scratch):
    cases = [(f"case-{n}.csv", ts(n), [("10", "Money", USER, "[OWNER]"), ("11", "Money", USER, "nobody"), (f"2{n}", "Money", USER, "[OWNER]")]) for n in (1, 2, 3, 4)]
    grants = [("grant-migration-010124-00001.csv", ts(5), [grant("10", "4"), grant("30")])]
    return write_tables(spark, f"{scratch}/tables", *LOOKUPS, [], {"case": cases, "grant": grants})


def test_packed_ids_differ_when_the_texts_do_and_come_back(spark):
    plain = USER.replace("-", "")
    texts = [USER, USER.upper(), USER + "\n", " " + USER, plain, plain.upper(), "1000000053357325", "100", "", " ", "ab", "AB", "u", "d12", "/parties/0/näme", "a" * 4001, "a" * 4002, None]
    rows = spark.createDataFrame([(t,) for t in texts], "id string").select("id", TX.pack_id(F.col("id")).alias("packed"))
    rows = rows.select("id", "packed", TX.unpack_id(F.col("packed")).alias("back")).collect()
    assert [r.back for r in rows] == texts
    assert len({r.packed and bytes(r.packed) for r in rows}) == len(texts)
    assert [len(r.packed) for r in rows if r.id in (USER, plain, "1000000053357325")] == [17, 17, 9]


def test_rows_meet_the_store_with_packed_ids(spark, root, monkeypatch):
    kinds, presence = [], upload_order.store_presence

    def watched(spec, groups, *rest, **options):
        kinds.extend(dict(groups.dtypes)[c] for c in spec.id_columns)
        return presence(spec, groups, *rest, **options)

    monkeypatch.setattr(upload_order, "store_presence", watched)
    got = loads.plan_load(tables(spark, root), ("case",)).appended()
    assert sorted((r.resource_id, r.accessor_id) for r in got.collect()) == [(n, USER) for n in ("10", "21", "22", "23", "24")]
    assert kinds == ["binary", "binary"]


def test_only_rejected_and_refused_rows_are_looked_up_after_the_load(spark, root, monkeypatch):
    looked_up, presence = [], feedback.store_presence

    def watched(spec, groups, *rest, **options):
        looked_up.extend(tuple(r.vals) for r in groups.collect())
        return presence(spec, groups, *rest, **options)

    monkeypatch.setattr(feedback, "store_presence", watched)
    got = feedback.access_missing_after_load(spark, root).collect()
    assert looked_up == [("11", "Money", USER, "nobody")]
    assert [(r.feed, r.rows, r.files, r.reason) for r in got] == [("case", 4, 4, "unknown_role")]


def test_permission_changes_compare_packed_ids(spark, root, monkeypatch):
    kinds, of_keys = [], permission_changes.of_keys

    def watched(rows, keys, *rest, **options):
        kinds.append(dict(keys.dtypes)["accessor_id"])
        return of_keys(rows, keys, *rest, **options)

    monkeypatch.setattr(permission_changes, "of_keys", watched)
    got = permission_changes.apply_permission_changes(spark, root).collect()
    assert sorted((r.resource_id, r.accessor_id, r.permissions) for r in got) == [("10", USER, 4), ("30", USER, 2)]
    assert set(kinds) == {"binary"}


def test_rows_that_look_alike_are_one_example(spark, scratch, monkeypatch):
    examples, cut = [], risk.cut_lineage
    monkeypatch.setattr(risk, "cut_lineage", lambda df: examples.append(cut(df)) or examples[-1])
    rows = [(str(n), "Money", USER, role) for n in range(20) for role in ("[OWNER]", "nobody")]
    root = write_tables(spark, f"{scratch}/alike", *LOOKUPS, [], {"case": [(f"case-{n}.csv", ts(n), rows) for n in (1, 2, 3, 4)]})
    got = risk.feed_risk(tables(spark, root), "case").collect()
    assert sorted((r.run_no, r.label, r.w) for r in examples[0].collect()) == [(n, label, 20.0) for n in (1, 2, 3, 4) for label in (0.0, 1.0)]
    assert [(r.src_file, r.rows, r.rejected) for r in got] == [("case-4.csv", 40, 20)]
