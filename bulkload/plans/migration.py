"""Operator entry points: run one named batch file's seed or load script and publish its metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.plans.batch import rejected_rows, top_rows_per_file
from bulkload.plans.classify import FeedBatches, outcome_totals
from bulkload.plans.feeds import FEEDS
from bulkload.plans.seeding import SeedRuns
from bulkload.session import cut_lineage, new_run_dir
from bulkload.sources.sinks import replace_rejects, write_report, write_table
from bulkload.sources.tables import Tables, tables

FEED_ORDER = ("case", "annotation", "grant")
METRIC_COLUMNS = (
    "refused", "rows_read", "file_duplicates", "already_present", "rejected", "accepted",
    "inserted", "pre_count", "post_count", "services", "resources", "roles",
)


class UnknownBatch(LookupError):
    """No landed feed holds a batch file of that name."""


def find_batch(t: Tables, file_name: str) -> tuple[str, DataFrame]:
    """(feed, rows) of the named batch file; the filter on src_file reaches the scan."""
    for feed in FEED_ORDER:
        rows = t.feed(feed).where(F.col("src_file") == file_name)
        if rows.limit(1).count():
            return feed, rows
    raise UnknownBatch(file_name)


def load_metrics(t: Tables, feed: str, rows: DataFrame, resources=None, roles=None, out: str | None = None) -> DataFrame:
    """Load one file alone against the store: one metrics row; rejects and a sample written to ``out``."""
    b = FeedBatches(FEEDS[feed], rows, t.grants, resources if resources is not None else t.resources,
                    roles if roles is not None else t.roles)
    # The counts, the rejects and the new grants all derive from it.
    classified = cut_lineage(b.classified())
    totals = outcome_totals(classified)
    inserted = b.new_grants(classified).groupBy("src_file").agg(F.count(F.lit(1)).alias("inserted"))
    pre = t.grants.agg(F.count(F.lit(1)).alias("pre_count"))
    zero = F.lit(0).cast("bigint")
    m = b.files.join(totals, "src_file", "left").join(inserted, "src_file", "left").crossJoin(F.broadcast(pre))
    metrics = m.select(
        F.col("src_file").alias("file_name"), F.lit("load").alias("action"), "refused",
        F.col("rows").cast("bigint").alias("rows_read"),
        F.coalesce("file_duplicate", zero).alias("file_duplicates"),
        *[F.coalesce(o, zero).alias(o) for o in ("already_present", "rejected", "accepted")],
        F.coalesce("inserted", zero).alias("inserted"),
        F.col("pre_count"), (F.col("pre_count") + F.coalesce("inserted", zero)).alias("post_count"),
        zero.alias("services"), zero.alias("resources"), zero.alias("roles"),
    )
    if out:
        rejects = rejected_rows(b, classified)
        replace_rejects(rejects.drop("src_file"), f"{out}/rejects")
        sample = top_rows_per_file(rejects, list(FEEDS[feed].reject_columns)).drop("src_file")
        write_report(metrics, sample, out)
        write_table(b.new_grants(classified).select(*S.GRANT_COLUMNS), f"{out}/appended")
    return metrics


def seed_metrics(t: Tables, feed: str, rows: DataFrame, out: str | None = None) -> tuple[DataFrame, SeedRuns]:
    """Seed one file alone against the lookups: one metrics row; lookups written to ``out``."""
    runs = SeedRuns(t, feed, raw=rows)
    ins = runs.inserted_rows().groupBy("src_file").pivot("lookup", ["services", "resources", "roles"]).count()
    zero = F.lit(0).cast("bigint")
    m = runs.all_files.join(ins, "src_file", "left")
    metrics = m.select(
        F.col("src_file").alias("file_name"), F.lit("seed").alias("action"), "refused",
        *[zero.alias(c) for c in ("rows_read", "file_duplicates", "already_present", "rejected", "accepted", "inserted", "pre_count", "post_count")],
        *[F.coalesce(F.col(k), zero).cast("bigint").alias(k) for k in ("services", "resources", "roles")],
    )
    if out:
        runs.write(f"{out}/lookups")
        write_report(metrics, None, out)
    return metrics, runs


def run_named_migration(spark: SparkSession, root: str, file_name: str, action: str) -> DataFrame:
    """Run the seed or load script of one named batch file alone and publish its metrics."""
    if action not in ("seed", "load"):
        raise ValueError("action must be 'seed' or 'load'")
    t = tables(spark, root)
    feed, rows = find_batch(t, file_name)
    out = new_run_dir(spark, f"{action}-{file_name}")
    if action == "load":
        return load_metrics(t, feed, rows, out=out)
    return seed_metrics(t, feed, rows, out=out)[0]


def seed_and_load_batch(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    """Seed the lookups from one named file, then load that file against the grown lookups."""
    t = tables(spark, root)
    feed, rows = find_batch(t, file_name)
    out = new_run_dir(spark, f"seed-load-{file_name}")
    _, runs = seed_metrics(t, feed, rows, out=f"{out}/seed")
    grown = runs.lookups_after()
    load_metrics(t, feed, rows, grown["resources"], grown.get("roles", t.roles), out=f"{out}/load")
    return spark.read.parquet(f"{out}/load/appended")
