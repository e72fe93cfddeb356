"""Jobs on the sf0.001 tables: replay comparisons, reconciliation laws and plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.plans import batch, loads, seeding
from bulkload.plans.loads import plan_load
from bulkload.sources.tables import tables
from replay import replay

FEED_COLUMNS = {"case": S.CASE_COLUMNS, "annotation": S.ANNOTATION_COLUMNS, "grant": S.GRANT_COLUMNS}


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _files(t, feed):
    rows = t.feed(feed).collect()
    out = {}
    for r in rows:
        f = out.setdefault(r.src_file, (feed, r.src_file, r.received_at, []))
        f[3].append(tuple(r[c] for c in FEED_COLUMNS[feed]))
    return list(out.values())


@pytest.mark.parametrize("feeds", [("case",), ("annotation",), ("grant",), ("case", "annotation", "grant")])
def test_loads_match_replay(spark, root, feeds):
    t = tables(spark, root)
    files = [f for feed in feeds for f in _files(t, feed)]
    store = [tuple(r) for r in t.grants.collect()]
    want_app, want_rep = replay(files, store, [tuple(r) for r in t.resources.collect()], [tuple(r) for r in t.roles.collect()])
    load = plan_load(t, feeds)
    assert load.appended().count() == len(want_app)
    for r in load.report().collect():
        n, counts = want_rep[r.src_file]
        assert (r.rows_read, r.refused) == (n, counts is None)
        if counts:
            assert (r.file_duplicates, r.already_present, r.rejected, r.accepted, r.inserted) == counts


def test_per_file_metrics_reconcile(spark, root):
    for r in batch.outcome_counts_per_file(spark, root).collect():
        assert r.post_count == r.pre_count + r.inserted
        if not r.refused:
            assert r.file_duplicates + r.already_present + r.rejected + r.accepted == r.rows_read
        if r.feed == "grant":
            assert r.inserted == r.accepted


def test_sequential_reports_chain(spark, root):
    rows = loads.sequential_load_reports(spark, root).collect()
    for feed in ("case", "annotation", "grant"):
        runs = sorted((r for r in rows if r.feed == feed), key=lambda r: r.run_no)
        assert [r.run_no for r in runs] == list(range(1, len(runs) + 1))
        for a, b in zip(runs, runs[1:]):
            assert b.pre_count == a.post_count


def test_rerun_seed_inserts_nothing(spark, root):
    rows = seeding.rerun_completed_seed(spark, root).collect()
    assert rows and all(r.services == r.resources == r.roles == 0 for r in rows)


def test_rerun_load_adds_nothing(spark, root):
    first = {r.src_file: r for r in plan_load(tables(spark, root), ("grant",)).report().collect()}
    for r in loads.rerun_completed_load(spark, root).collect():
        assert r.inserted == 0
        assert r.rejected == first[r.src_file].rejected
        assert r.already_present == first[r.src_file].accepted + first[r.src_file].already_present


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_classification_plans_stay_in_the_jvm(spark, root):
    for fn in (batch.classify_case_rows, batch.classify_annotation_rows, batch.classify_grant_rows):
        plan = _plan(fn(spark, root))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in plan


def test_named_file_filter_reaches_the_scan(spark, root):
    t = tables(spark, root)
    df = t.grant_feed.where(F.col("src_file") == "x").select("resource_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(src_file), EqualTo(src_file,x)]" in plan
    assert "ReadSchema: struct<resource_id:string,src_file:string>" in plan


def test_reject_risk_model_ranks_held_out_rows(spark, root):
    from bulkload.plans.risk import reject_risk_model

    rows = reject_risk_model(spark, root).collect()
    assert {r.feed for r in rows} == {"case", "annotation", "grant"}
    for r in rows:
        assert r.held_out_auc > 0.8
        assert 0 <= r.expected_rejects <= r.rows


def test_outcome_shares_equal_the_counts_per_file(spark, root):
    from bulkload.plans.approx import outcome_shares
    from bulkload.plans.batch import classify_grant_rows, feed_batches

    t = tables(spark, root)
    shares = {r.outcome: r.share for r in outcome_shares(t, "grant").collect()}
    assert abs(sum(shares.values()) - 1) < 1e-9
    rows = feed_batches(t, "grant").files.agg({"rows": "sum"}).first()[0]
    rejected = classify_grant_rows(spark, root).agg({"rejected": "sum"}).first()[0]
    assert abs(shares["rejected"] - rejected / rows) < 1e-9


def test_raw_upload_outcomes_reconcile(spark, root):
    from bulkload.plans.raw_files import raw_upload_outcomes

    rows = raw_upload_outcomes(spark, root).collect()
    assert rows
    for r in rows:
        if r.refused:
            assert r.inserted == 0 and r.post_count == r.pre_count
        else:
            assert r.file_duplicates + r.already_present + r.rejected + r.accepted == r.rows_read


def test_upload_order_plans_stay_in_the_jvm(spark, root):
    load = plan_load(tables(spark, root), ("case", "annotation", "grant"))
    for df in (load.appended(), load.report(), load.classified("grant")):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
