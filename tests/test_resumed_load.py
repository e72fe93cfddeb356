"""A load that was stopped goes on from its last finished step. All names and rows are made up for the tests."""

import os

import pytest
from builders import ts, write_tables

from bulkload.plans import loads
from bulkload.session import StageTables
from bulkload.sources.store_counts import StoreCounts


class Stopped(Exception):
    pass


def test_a_stopped_load_goes_on_and_fills_a_given_store(spark, scratch, monkeypatch):
    rows = lambda *ids: [(i, "Money", "u1", role) for i in ids for role in ("[OWNER]", "nobody")]
    feeds = {"case": [("case-a.csv", ts(1), rows("1", "2")), ("case-b.csv", ts(2), rows("2", "3"))]}
    root = write_tables(
        spark, f"{scratch}/tables", [("claims", "Claims")], [("claims", "CASE", "Money")], [("[OWNER]", "RESOURCE", "PUBLIC", "ROLE_BASED")], [], feeds
    )
    out, store, cut, steps = f"{scratch}/out", f"{scratch}/store", StageTables.cut, []

    def watched(self, step, df):
        if stop == step:
            raise Stopped
        before = set(self._made)
        table = cut(self, step, df)
        steps.extend(self._made.keys() - before)
        return table

    monkeypatch.setattr(StageTables, "cut", watched)
    stop = "classified-case"
    with pytest.raises(Stopped):
        loads.run_load(spark, root, ("case",), out, store)
    assert "fired" in steps or "groups-case" in steps
    before, stop = set(steps), None
    steps.clear()
    got = loads.run_load(spark, root, ("case",), out, store)
    assert sorted((r.resource_id, r.src_file) for r in got.collect()) == [("1", "case-a.csv"), ("2", "case-a.csv"), ("3", "case-b.csv")]
    assert "classified-case" in steps and not before & set(steps)
    assert {name.split("@")[0] for name in os.listdir(f"{out}/steps")} == before

    # The next load into this store finds its grants there.
    again = loads.run_load(spark, root, ("case",), f"{scratch}/again", store)
    assert again.count() == 0 and spark.read.parquet(store).count() == 3
    assert os.listdir(f"{scratch}/again/steps") == []
    assert StoreCounts(spark, store, spark.read.parquet(f"{root}/resource_defs.parquet"), spark.read.parquet(f"{root}/role_defs.parquet")).recounted is False
    report = {r.src_file: (r.already_present, r.rejected, r.pre_count) for r in spark.read.parquet(f"{scratch}/again/report").collect()}
    assert report == {"case-a.csv": (2, 2, 3), "case-b.csv": (2, 2, 3)}
