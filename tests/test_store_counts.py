"""Counts kept beside a store equal a full recount. All rows are made up for the test."""

import random

import pytest

from bulkload import schemas as S
from bulkload.operators.constraints import ConstraintViolation, violation_counts
from bulkload.sources import store_counts
from bulkload.sources.store_counts import StoreCounts


def test_counts_follow_every_append_and_mend_themselves(spark, scratch, monkeypatch):
    monkeypatch.setattr(store_counts, "PARTS", 4)
    draw = random.Random(1)
    grant = lambda: (str(draw.randint(1, 9)), "USER", "u1", "", draw.randint(1, 3), "s", draw.choice("mno"), "CASE", draw.choice(["r", "q", None]))
    batch = lambda n: spark.createDataFrame([grant() for _ in range(n)], S.GRANT_SCHEMA)
    resources = spark.createDataFrame([("s", "CASE", "m"), ("s", "CASE", "n")], S.RESOURCE_SCHEMA)
    roles = spark.createDataFrame([("r", "a", "b", "c")], S.ROLE_SCHEMA)
    store = f"{scratch}/store"
    recount = lambda: violation_counts(spark.read.parquet(store), resources, roles).first().asDict()

    for rows in (12, 25):
        counts = StoreCounts(spark, store, resources, roles)
        assert counts.recounted == (rows == 12)
        assert counts.append(batch(rows)) == recount()
    with pytest.raises(ConstraintViolation):
        counts.append(batch(1), on_violation="fail")
    assert counts.totals().first().base_count == 37 == spark.read.parquet(store).count()

    # Rows that came without the counts.
    batch(10).write.mode("append").parquet(store)
    mended = StoreCounts(spark, store, resources, roles)
    assert mended.recounted
    total = mended.totals().first()
    assert {"duplicated_keys": total.base_dup, "resource_orphans": total.base_res, "role_orphans": total.base_role} == recount()
    # Lookups may grow: orphans are judged by them as they are.
    grown = StoreCounts(spark, store, resources.union(spark.createDataFrame([("s", "CASE", "o")], S.RESOURCE_SCHEMA)), roles)
    assert not grown.recounted and grown.totals().first().base_res == 0
