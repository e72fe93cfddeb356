"""What senders hear back after a load: rejected rows to correct, and access that was sent in vain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkload.functions import text as TX
from bulkload.operators.ordering import running_sum
from bulkload.plans.classify import expand_copies, flag_validity, reject_reason, store_presence, union_all
from bulkload.plans.feeds import FEEDS, GRANT, FeedSpec, with_derived
from bulkload.plans.loads import ALL_FEEDS, plan_load
from bulkload.session import bounded_broadcast, cut_lineage, new_run_dir
from bulkload.sources.sinks import write_table
from bulkload.sources.tables import tables


def csv_field(value: Column) -> Column:
    """A text as CSV: NULL is an empty field, empty text two quotes; quotes only where they are needed."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), F.lit("")).when((value == "") | value.rlike('[,"\r\n]'), quoted).otherwise(value)


def number_copies(rows: DataFrame, columns, copies: str) -> DataFrame:
    """One row per copy, with its ``record_no`` from 1 within ``src_file`` in the order of ``columns``.

    NULLs come first. Ranges of the order are numbered apart and then moved on by the rows
    before them, so a file of any size is the work of many tasks.
    """
    order = [F.col(c).asc_nulls_first() for c in columns]
    ranges = cut_lineage(rows.repartitionByRange("src_file", *order).withColumn("_range", F.spark_partition_id()))
    placed = running_sum(ranges, order, "_range", [copies], within=["src_file"])
    each = expand_copies(placed, copies, number="_nth")
    return each.withColumn("record_no", F.col(f"{copies}_before") + F.col("_nth")).drop("_range", "_nth", copies, f"{copies}_before")


def return_rejects_as_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected rows of every file of each feed's load as CSV records, for the sender to correct.

    Every copy counts. Grant rows are trimmed, as the load reads them. Under ``out`` (by
    default a fresh folder), ``csv/src_file=<name>`` holds one file for each batch file with
    rejects: a header with the column names, then the records in order.
    """
    t, out = tables(spark, root), out or new_run_dir(spark, "returned-rejects")
    parts = []
    for feed in ALL_FEEDS:
        columns = FEEDS[feed].reject_columns
        rejected = plan_load(t, (feed,)).classified(feed).where(F.col("rejected") > 0)
        texts = rejected.select("src_file", *[F.col(c).cast("string").alias(c) for c in columns], reject_reason().alias("reason"), "rejected")
        record = F.concat_ws(",", *[csv_field(F.col(c)) for c in columns])
        parts.append(
            number_copies(texts, columns, "rejected").select(
                F.lit(feed).alias("feed"), "src_file", "record_no", record.alias("record"), "reason"
            )
        )
    records = cut_lineage(union_all(parts))
    header = F.coalesce(*[F.when(F.col("feed") == f, F.lit(",".join(FEEDS[f].reject_columns))) for f in ALL_FEEDS])
    headers = records.select("feed", "src_file").distinct().select("src_file", F.lit(0).alias("record_no"), header.alias("record"))
    lines = headers.unionByName(records.select("src_file", "record_no", "record")).repartition("src_file")
    lines.sortWithinPartitions("src_file", "record_no").select("src_file", "record").write.partitionBy("src_file").text(f"{out}/csv")
    return records


def sent_texts(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """Every landed row's values as text: for grants trimmed, with integers in plain decimal form."""
    if spec is not GRANT:
        return raw.select("src_file", *spec.columns)
    number = F.col("permissions")
    texts = {c: TX.trim_spaces(F.col(c)) for c in spec.columns if c not in ("permissions", "accessor_type")}
    texts["permissions"] = F.coalesce(TX.parse_int32(number).cast("string"), number)
    return raw.select("src_file", *spec.columns).withColumns(texts)


def possible_matches(spec: FeedSpec, rows: DataFrame, store: DataFrame) -> DataFrame:
    """Stored grants that may match one of ``rows``: only hashes of the matched columns are shuffled to find them."""
    pairs = [(r, s) for r, s in spec.present_on if r not in spec.present_null_safe]
    if spec.present_scope:
        store = store.where(F.col(spec.present_scope[0]) == spec.present_scope[1])
    store = store.withColumn("_hash", F.xxhash64(*[s for _, s in pairs]))
    sides = rows.select(F.xxhash64(*[r for r, _ in pairs]).alias("_hash"), F.lit(0).alias("_side")).unionByName(store.select("_hash", F.lit(1).alias("_side")))
    both = sides.groupBy("_hash").agg(F.min("_side").alias("_a"), F.max("_side").alias("_b")).where("_a < _b").select("_hash")
    return store.join(cut_lineage(both), "_hash", "left_semi").drop("_hash")


def access_missing_after_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Access that any file sent and the store lacks after all feeds were loaded in upload order.

    One row per feed and distinct values, with the rows and files that hold them. ``reason`` is the
    rule that the values fail, or 'refused' if only refused files brought them. Written under
    ``out`` (by default a fresh folder): ``missing``, and ``report`` with the rows sent, held and
    missing for each feed.
    """
    t, out = tables(spark, root), out or new_run_dir(spark, "missing-access")
    load = plan_load(t)
    store, parts = load.store_after(), []
    for feed in ALL_FEEDS:
        spec = FEEDS[feed]
        # The store holds every row that was accepted or found there, so only the others can be missing.
        rejected = load.classified(feed).where(F.col("rejected") > 0)
        rejected = rejected.select("src_file", *[F.col(c).cast("string").alias(c) for c in spec.columns], F.col("copies").alias("rows"))
        refused = load.files.where(F.col("refused") & (F.col("feed") == feed)).select("src_file")
        unread = sent_texts(spec, t.feed(feed).join(bounded_broadcast(refused, 1_000_000), "src_file", "left_semi"))
        per_file = rejected.unionByName(unread.groupBy("src_file", *spec.columns).agg(F.count(F.lit(1)).alias("rows")))
        sent = per_file.groupBy(*spec.columns).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))
        # Judged as text: a value that doesn't fit its type is there all the same.
        judged = flag_validity(spec, sent, t.resources, t.roles).withColumn("vals", F.array(*spec.columns))
        if spec is GRANT:
            judged = judged.withColumn("permissions", TX.parse_int32(F.col("permissions")))
        judged = cut_lineage(with_derived(spec, judged))
        found = store_presence(spec, judged, possible_matches(spec, judged, store))
        reason = F.coalesce(reject_reason(), F.lit("refused"))
        parts.append(found.where(~F.col("in_store")).select(F.lit(feed).alias("feed"), "vals", "rows", "files", reason.alias("reason")))
    missing = union_all(parts)
    write_table(missing, f"{out}/missing")
    missing = spark.read.schema(missing.schema).parquet(f"{out}/missing")
    sent, lost = load.files.groupBy("feed").agg(F.sum("rows").alias("sent")), missing.groupBy("feed").agg(F.sum("rows").alias("missing"))
    report = sent.join(lost, "feed", "left").fillna(0, ["missing"])
    write_table(report.select("feed", "sent", (F.col("sent") - F.col("missing")).alias("held"), "missing"), f"{out}/report")
    return missing
