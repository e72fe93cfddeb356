"""Jobs over raw uploaded CSV lines: parse records and decide which files load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.plans.classify import FeedBatches, outcome_totals, union_all
from bulkload.plans.feeds import FEEDS
from bulkload.plans.upload_order import UploadOrderLoad
from bulkload.session import bounded_broadcast, cut_lineage, new_run_dir
from bulkload.sources.sinks import write_table
from bulkload.sources.csv import expected_fields, file_verdicts, parsed_records
from bulkload.sources.tables import tables


def read_feed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Records of uploaded files bound by position; files with a wrong field count yield nothing."""
    recs = cut_lineage(parsed_records(tables(spark, root).feed_lines))
    bad = recs.where(F.size("fields") != expected_fields(F.col("layout"))).select("file_name").distinct()
    return recs.join(bounded_broadcast(bad, 1_000_000), "file_name", "left_anti").select("file_name", "record_no", "fields")


def refuse_malformed_files(spark: SparkSession, root: str) -> DataFrame:
    """For each uploaded file: layout, record count, and whether and why it is refused whole."""
    return file_verdicts(tables(spark, root).feed_lines)


def raw_feed_rows(records: DataFrame, feed: str) -> DataFrame:
    """Records of one layout as landed feed rows (text columns by position, src_file)."""
    cols = FEEDS[feed].columns
    return records.where(F.col("layout") == feed).select(
        *[F.get(F.col("fields"), i).alias(c) for i, c in enumerate(cols)],
        F.col("file_name").alias("src_file"),
        F.lit(None).cast("timestamp").alias("received_at"),
    )


def raw_upload_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Migration metrics of every uploaded raw file, parsed from its lines and loaded alone.

    Files refused by the parser (wrong field count) or by typing (enum label,
    integer text) load nothing; the others are classified against the store and
    lookups as given, exactly as landed batch files are.
    """
    t = tables(spark, root)
    records = cut_lineage(parsed_records(t.feed_lines))
    verdicts = file_verdicts(t.feed_lines, records)
    loadable = verdicts.where(~F.col("refused")).select("file_name")
    records = records.join(bounded_broadcast(loadable, 1_000_000), "file_name", "left_semi")
    pre = t.grants.agg(F.count(F.lit(1)).alias("pre_count"))
    parts = []
    for feed in ("case", "annotation", "grant"):
        b = FeedBatches(FEEDS[feed], raw_feed_rows(records, feed), t.grants, t.resources, t.roles)
        c = b.classified()
        inserted = b.new_grants(c).groupBy("src_file").agg(F.count(F.lit(1)).alias("inserted"))
        parts.append(outcome_totals(c).join(inserted, "src_file", "left"))
    counts = union_all(parts).withColumnRenamed("src_file", "file_name")
    zero = F.lit(0).cast("bigint")
    out = verdicts.join(counts, "file_name", "left").crossJoin(F.broadcast(pre))
    return out.select(
        "file_name", "layout", "refused", "reason", F.col("records").alias("rows_read"),
        F.coalesce("file_duplicate", zero).alias("file_duplicates"),
        *[F.coalesce(c, zero).alias(c) for c in ("already_present", "rejected", "accepted", "inserted")],
        "pre_count",
        (F.col("pre_count") + F.coalesce("inserted", zero)).alias("post_count"),
    )


#: Upload time of files that have none: after all others.
LAST = "9999-12-31 00:00:00"


def uploaded_feeds(records: DataFrame, uploads: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """(feed rows by layout, runs without rows) of uploaded files, for a load in upload order.

    ``uploads`` has each file's verdict and ``received_at``; files without a time come last.
    Refused files bring no rows but still have a run, and so have files without records.
    """
    uploads = uploads.withColumn("received_at", F.coalesce("received_at", F.lit(LAST).cast("timestamp")))
    times = uploads.where(~F.col("refused")).select(F.col("file_name").alias("src_file"), "received_at")
    feeds = {name: raw_feed_rows(records, name).drop("received_at").join(times, "src_file") for name in FEEDS}
    idle = uploads.where((F.col("refused") | (F.col("records") == 0)) & F.col("layout").isin(*FEEDS)).select(
        F.col("layout").alias("feed"), F.col("file_name").alias("src_file"), "received_at",
        F.col("records").alias("rows"), "refused", "reason",
    )
    return feeds, idle


def load_raw_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Load uploaded raw files among the landed ones, in upload order; one row per grant that raw files add.

    Raw files take their upload time from ``feed_uploads``; those without one load last.
    Written under the run's folder: ``uploads`` (every raw file, whether and why it is
    refused) and the outputs of ``UploadOrderLoad.write``, the grant store among them. The
    report has a row for every file, refused and empty ones too.
    """
    t, out = tables(spark, root), new_run_dir(spark, "load-raw")
    records = cut_lineage(parsed_records(t.feed_lines))
    times = t.table("feed_uploads").groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    verdicts = file_verdicts(t.feed_lines, records).join(times, "file_name", "left")
    write_table(verdicts, f"{out}/uploads")
    uploads = spark.read.schema(verdicts.schema).parquet(f"{out}/uploads")
    raw, idle = uploaded_feeds(records, uploads)
    feeds = [(spec, t.feed(name).unionByName(raw[name])) for name, spec in FEEDS.items()]
    load = UploadOrderLoad(feeds, t.grants, t.resources, t.roles, more_runs=idle)
    loc = load.write(out, f"{out}/store")
    appended = load.appended().schema
    load.stages.drop()
    accepted = uploads.where(~F.col("refused")).select("file_name")
    grants = spark.read.schema(appended).parquet(loc["appended"])
    return grants.join(accepted, F.col("src_file") == F.col("file_name"), "left_semi").select(*S.GRANT_COLUMNS, "src_file")
