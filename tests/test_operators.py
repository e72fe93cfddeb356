"""Generic operators on small made-up frames: splits, duplicates, lookups, constraints."""

import pytest
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.operators.constraints import ConstraintViolation, checked_append, unique_violations
from bulkload.operators.dedupe import group_copies, mark_duplicates
from bulkload.operators.existing import mark_present, new_rows
from bulkload.operators.lookups import flag_unknown
from bulkload.operators.split import split_rows


def test_split_keeps_null_rows(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    removed, kept = split_rows(df, F.col("v") > 2)
    assert [r.v for r in removed.collect()] == [3]
    assert sorted(r.v for r in kept.collect() if r.v is not None) == [1] and kept.count() == 2


def test_rows_holding_null_are_never_duplicates(spark):
    df = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", None), ("a", None)], "x string, y string")
    g = {(r.x, r.y): (r.file_duplicate, r.remaining) for r in mark_duplicates(group_copies(df, ["x", "y"]), ["x", "y"]).collect()}
    assert g == {("a", "b"): (1, 1), ("a", None): (0, 2)}


def test_null_safe_match_only_where_asked(spark):
    rows = spark.createDataFrame([("a", None), ("b", "r")], "k string, rel string")
    keys = spark.createDataFrame([("a", None), ("b", "r")], "k string, rel string")
    strict = {r.k: r.in_store for r in mark_present(rows, keys, ["k", "rel"]).collect()}
    safe = {r.k: r.in_store for r in mark_present(rows, keys, ["k", "rel"], null_safe=("rel",)).collect()}
    assert strict == {"a": False, "b": True}
    assert safe == {"a": True, "b": True}


def test_not_in_is_three_valued(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "v string")
    known = spark.createDataFrame([("x",)], "k string")
    with_null = spark.createDataFrame([("x",), (None,)], "k string")
    empty = spark.createDataFrame([], "k string")

    def flags(lk):
        return {r.v: r.unknown for r in flag_unknown(df, "v", lk, "k", "unknown").collect()}

    assert flags(known) == {"x": False, "y": True, None: False}
    # A NULL key turns every miss into NULL, which a DELETE does not act on.
    assert flags(with_null) == {"x": False, "y": False, None: False}
    assert flags(empty) == {"x": True, "y": True, None: False}


def test_new_rows_is_except(spark):
    cand = spark.createDataFrame([("a", None), ("a", None), ("b", "1")], "x string, y string")
    stored = spark.createDataFrame([("b", "1")], "x string, y string")
    assert [tuple(r) for r in new_rows(cand, stored).collect()] == [("a", None)]


def _grants(spark, rows):
    return spark.createDataFrame(rows, S.GRANT_SCHEMA)


def test_checked_append_fails_or_reports(spark, scratch):
    resources = spark.createDataFrame([("svc", "CASE", "n")], S.RESOURCE_SCHEMA)
    roles = spark.createDataFrame([("r", "IDAM", "PUBLIC", "EXPLICIT")], S.ROLE_SCHEMA)
    target = _grants(spark, [("1", "USER", "u", "", 2, "svc", "n", "CASE", "r")])
    new = _grants(spark, [("1", "USER", "u", "", 6, "svc", "n", "CASE", "r")])
    loc = f"{scratch}/store"
    target.write.parquet(loc)
    with pytest.raises(ConstraintViolation):
        checked_append(new, target, resources, roles, loc, on_violation="fail")
    assert spark.read.parquet(loc).count() == 1
    counts = checked_append(new, target, resources, roles, loc, on_violation="report").first()
    assert counts.duplicated_keys == 1 and counts.resource_orphans == 0
    assert spark.read.parquet(loc).count() == 2
    assert unique_violations(spark.read.parquet(loc)).first().masks == 2
