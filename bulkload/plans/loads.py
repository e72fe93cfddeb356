"""Load jobs: every batch file of a feed (or of all feeds) in upload order.

Each job writes its side outputs (grant store, rejects, reports and reject samples)
under a fresh folder of the shared work folder, and returns the appended grants read
back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.plans.classify import union_all
from bulkload.plans.feeds import FEEDS
from bulkload.plans.upload_order import UploadOrderLoad
from bulkload.session import StageTables, new_run_dir
from bulkload.sources.sinks import replace_rejects
from bulkload.sources.store_counts import StoreCounts
from bulkload.sources.tables import Tables, read_if_written, tables

ALL_FEEDS = ("case", "annotation", "grant")


def plan_load(
    t: Tables,
    feeds=ALL_FEEDS,
    store: DataFrame | None = None,
    stages: StageTables | None = None,
    counts: StoreCounts | None = None,
) -> UploadOrderLoad:
    """The upload-order load of ``feeds`` against ``store`` (the given store by default)."""
    return UploadOrderLoad(
        [(FEEDS[f], t.feed(f)) for f in feeds],
        t.grants if store is None else store,
        t.resources,
        t.roles,
        stages=stages,
        counts=counts,
    )


def run_load(
    spark: SparkSession, root: str, feeds=ALL_FEEDS, out: str | None = None, store: str | None = None
) -> DataFrame:
    """Run the load, write its outputs under ``out``, and return the appended grants with their src_file.

    ``store`` is the location of a grant store to load into: the runs see what it holds and
    add to it, and its constraints are checked by the counts kept beside it. By default they see ``access_grants``, and new grants go to ``store`` under
    ``out``. A load that was stopped goes on from its last finished step when it is called
    with the same ``out`` over unchanged tables. The tables between the steps are deleted at the end, but for
    those that an earlier call left under ``steps``.
    """
    out = out or new_run_dir(spark, "load-" + "-".join(feeds))
    t = tables(spark, root)
    counts = StoreCounts(spark, store, t.resources, t.roles) if store else None
    held = read_if_written(spark, store, S.GRANT_SCHEMA) if store else None
    load = plan_load(t, feeds, held, StageTables(spark, f"{out}/steps"), counts)
    loc = load.write(out, store or f"{out}/store")
    appended = load.appended().schema
    load.stages.drop()
    return spark.read.schema(appended).parquet(loc["appended"]).select(*S.GRANT_COLUMNS, "src_file")


def load_case_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load every case-role file in upload order; one row per appended grant."""
    return run_load(spark, root, ("case",))


def load_annotation_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load every annotation file in upload order; one row per appended grant."""
    return run_load(spark, root, ("annotation",))


def load_grant_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load every ready-made grant file in upload order; one row per appended grant."""
    return run_load(spark, root, ("grant",))


def load_all_feeds_in_upload_order(spark: SparkSession, root: str) -> DataFrame:
    """Load the files of all three feeds into one store, interleaved by upload time."""
    return run_load(spark, root, ALL_FEEDS)


def sequential_load_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report of every run of each feed's load, each feed starting from the given store."""
    t = tables(spark, root)
    cols = [
        "feed", "src_file", "run_no", "refused", "rows_read", "file_duplicates", "already_present",
        "rejected", "accepted", "inserted", "pre_count", "post_count",
    ]
    return union_all([plan_load(t, (f,)).report().select(*cols) for f in ALL_FEEDS])


def store_growth_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Stored grants per service before, and appended per feed, when all feeds load in upload order."""
    t = tables(spark, root)
    app = plan_load(t).appended()
    before = t.grants.groupBy("service_name").agg(F.count(F.lit(1)).alias("before"))
    added = app.groupBy("service_name").pivot("feed", list(ALL_FEEDS)).agg(F.count(F.lit(1)))
    out = before.join(added, "service_name", "full").fillna(0, ["before", *ALL_FEEDS])
    return out.select(
        "service_name",
        F.col("before").cast("bigint").alias("before"),
        F.col("case").cast("bigint").alias("from_case"),
        F.col("annotation").cast("bigint").alias("from_annotation"),
        F.col("grant").cast("bigint").alias("from_grant"),
        (F.col("before") + F.col("case") + F.col("annotation") + F.col("grant")).cast("bigint").alias("after"),
    )


def rerun_completed_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the grant load twice; the second pass must add nothing and reject the same rows."""
    t = tables(spark, root)
    out = new_run_dir(spark, "rerun-grant")
    loc = plan_load(t, ("grant",)).write(f"{out}/first")
    store = t.grants.unionByName(spark.read.parquet(loc["appended"]).select(*S.GRANT_COLUMNS))
    second = plan_load(t, ("grant",), store=store).report()
    return second.select(
        "src_file", "rows_read", "file_duplicates", "already_present", "rejected", "accepted", "inserted"
    )


def rejects_after_last_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The case rejects table after all case runs: the last run's rejected rows only.

    Each run would replace the table, so only the last content is written, to ``rejects``
    under ``out`` (by default a fresh folder). Without rejects it is empty but has its columns.
    """
    rejects = plan_load(tables(spark, root), ("case",)).last_run_rejects("case")
    location = f"{out or new_run_dir(spark, 'rejects-case')}/rejects"
    replace_rejects(rejects, location)
    return spark.read.schema(rejects.schema).parquet(location)


def run_violation_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per run of each feed's load: duplicated unique keys and orphans of the store after the run."""
    t = tables(spark, root)
    cols = ["feed", "src_file", "run_no", "inserted", "post_count", "duplicated_keys", "resource_orphans", "role_orphans"]
    return union_all([plan_load(t, (f,)).report().select(*cols) for f in ALL_FEEDS])
