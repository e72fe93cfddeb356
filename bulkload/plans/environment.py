"""A new environment: a grant store with its lookups, filled from named CSV files in storage.

Every call seeds the lookups from the files it is given and loads them, in upload order,
and the next call goes on from there. Under the environment's place lie the tables
``store``, ``services``, ``resources`` and ``roles``, one part for each call, and a
readable report for each file under ``reports``. A call counts once it is listed in
``calls``, which it writes last: whatever a stopped call left behind is never read, and
the files can simply be loaded again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkload import schemas as S
from bulkload.plans.classify import union_all
from bulkload.plans.feeds import FEEDS
from bulkload.plans.raw_files import uploaded_feeds
from bulkload.plans.seed_and_load import SeedThenLoad
from bulkload.session import bounded_broadcast, cut_lineage
from bulkload.sources.csv import expected_fields, file_verdicts, layout_of, parsed_records, read_batch
from bulkload.sources.tables import GivenTables, read_if_written

STORE_SCHEMA = T.StructType([*S.GRANT_SCHEMA.fields, T.StructField(S.SRC_FILE, T.StringType())])
SCHEMAS = {"store": STORE_SCHEMA, "services": S.SERVICE_SCHEMA, "resources": S.RESOURCE_SCHEMA, "roles": S.ROLE_SCHEMA}
CALL = T.StructField("call", T.StringType())

#: What a report says of each file, and the column that holds it.
REPORT_LINES = {
    "rows read": "rows_read",
    "repeated in the file": "file_duplicates",
    "already in the store": "already_present",
    "rejected": "rejected",
    "accepted": "accepted",
    "grants added": "inserted",
    "grants before": "pre_count",
    "grants after": "post_count",
    "services registered": "services",
    "resources registered": "resources",
    "roles registered": "roles",
}


def read_environment(spark: SparkSession, place: str, table: str) -> DataFrame:
    """One of the environment's tables, as the finished calls left it."""
    calls = read_if_written(spark, f"{place}/calls", T.StructType([CALL]))
    schema = SCHEMAS[table]
    rows = read_if_written(spark, f"{place}/{table}", T.StructType([*schema.fields, CALL]))
    return rows.join(bounded_broadcast(calls), "call", "left_semi").select(*schema.names)


def readable_reports(runs: DataFrame, samples: dict[str, DataFrame]) -> DataFrame:
    """Lines of text for each file, in order of ``place``: its verdict, counts and a sample of its rejected rows."""
    verdict = F.when(F.col("refused"), F.concat(F.lit("refused: bad "), F.regexp_replace("reason", "_", " "))).otherwise("loaded")
    counts = [F.concat(F.lit(f"{label}: "), F.coalesce(column, F.lit(0)).cast("string")) for label, column in REPORT_LINES.items()]
    head = F.array(F.concat(F.lit("file: "), "src_file"), verdict, *counts)
    parts = [runs.select("src_file", F.posexplode(head).alias("place", "line"))]
    for feed, sample in samples.items():
        row = F.to_json(F.struct(*FEEDS[feed].reject_columns), {"ignoreNullFields": "false"})
        parts.append(sample.select("src_file", (F.col("rank") + 100).alias("place"), F.concat(F.lit("rejected row: "), row).alias("line")))
    return union_all(parts)


def fill_environment(
    spark: SparkSession, folder: str, names: list[str], place: str, times: DataFrame | None = None
) -> DataFrame:
    """Seed and load CSV files into the environment at ``place``; returns its whole store with each grant's src_file.

    ``names`` are files in ``folder``, whose prefix tells their layout. They go by
    ``received_at`` in ``times`` (file_name, received_at), those without a time last, and
    ties by name. A file with a bad record, label or number is refused whole and adds no
    grants; an annotation file with a bad label still registers its names.
    """
    place, call = place.rstrip("/"), f"c{uuid.uuid4().hex[:12]}"
    lines = read_batch(spark, folder, names)
    records = cut_lineage(parsed_records(lines))
    given = spark.createDataFrame([(name,) for name in sorted(set(names))], "file_name string")
    when = times if times is not None else spark.createDataFrame([], "file_name string, received_at timestamp")
    verdicts = file_verdicts(lines, records).drop("layout")
    uploads = cut_lineage(
        given.join(verdicts, "file_name", "left")
        .join(when.groupBy("file_name").agg(F.min("received_at").alias("received_at")), "file_name", "left")
        .fillna({"records": 0, "refused": False})
        .withColumn("layout", layout_of(F.col("file_name")))
    )
    # Rows with a bad label or number are refused by the load, which lets the annotation seed read them.
    parsed = uploads.withColumn("refused", F.coalesce(F.col("reason") == "field_count", F.lit(False)))
    whole = records.where(F.size("fields") == expected_fields(F.col("layout")))
    feeds, idle = uploaded_feeds(whole, parsed)

    old = {table: cut_lineage(read_environment(spark, place, table)) for table in SCHEMAS}
    job = SeedThenLoad(GivenTables(old["store"].select(*S.GRANT_COLUMNS), old["services"], old["resources"], old["roles"], feeds), idle)
    out = f"{place}/runs/{call}"
    loc = job.write(out)
    spark.read.schema(STORE_SCHEMA).parquet(loc["appended"]).write.parquet(f"{place}/store/call={call}")
    for table, rows in job.inserted().items():
        rows.select(*SCHEMAS[table].names).write.parquet(f"{place}/{table}/call={call}")

    seeded = spark.read.parquet(loc["lookup_rows"]).groupBy("src_file").pivot("lookup", ["services", "resources", "roles"]).count()
    runs = spark.read.parquet(loc["report"]).join(seeded, "src_file", "left")
    runs = runs.join(uploads.select(F.col("file_name").alias("src_file"), "reason"), "src_file", "left")
    samples = {feed: spark.read.parquet(f"{out}/load/reject_sample/{feed}") for feed in FEEDS}
    report = readable_reports(runs, samples).repartition("src_file").sortWithinPartitions("src_file", "place")
    report.select("src_file", "line").write.partitionBy("src_file").text(f"{place}/reports/call={call}")
    spark.createDataFrame([(call,)], T.StructType([CALL])).coalesce(1).write.mode("append").parquet(f"{place}/calls")
    return read_environment(spark, place, "store")
