"""A layout of one's own: a made-up five-column feed described as a FeedSpec and loaded."""

from dataclasses import replace

from pyspark.sql import functions as F

from builders import ts
from bulkload import schemas as S
from bulkload.plans.classify import FeedBatches
from bulkload.plans.feeds import FeedSpec, refusal_flags
from bulkload.plans.upload_order import UploadOrderLoad

COLUMNS = ("doc", "reader", "note", "kind", "role")


def prepare(df):
    return refusal_flags(df.select(*COLUMNS, S.SRC_FILE, S.RECEIVED_AT))


def to_grants(accepted, resources, extra=()):
    return accepted.select(
        "src_file",
        F.col("doc").alias("resource_id"),
        F.lit("USER").alias("accessor_type"),
        F.col("reader").alias("accessor_id"),
        F.col("note").alias("attribute"),
        F.lit(2).alias("permissions"),
        F.lit("Annotations").alias("service_name"),
        F.col("kind").alias("resource_name"),
        F.lit("ANNOTATION").alias("resource_type"),
        F.col("role").alias("relationship"),
        *extra,
    )


READS = FeedSpec(
    name="reads",
    columns=COLUMNS,
    group_columns=COLUMNS,
    dedupe_strict=COLUMNS[:4],
    dedupe_null_safe=("role",),
    present_on=(("doc", "resource_id"), ("reader", "accessor_id"), ("note", "attribute"), ("kind", "resource_name"), ("role", "relationship")),
    present_null_safe=("role",),
    required=COLUMNS[:4],
    resource_name_column="kind",
    role_column="role",
    role_optional=True,
    prepare=prepare,
    to_grants=to_grants,
    reject_columns=COLUMNS,
)


def test_derived_columns_and_collapsing_grants_come_from_the_layout(spark):
    """Notes that differ only in case give one grant, as this layout derives its note in lower case."""
    lower = replace(
        READS,
        derived=(("small", "note", F.lower),),
        distinct_grants=True,
        to_grants=lambda accepted, resources, extra=(): to_grants(accepted.withColumn("note", F.col("small")), resources, extra),
    )
    rows = [("d1", "u1", note, "note", None, "reads-1.csv", ts(0)) for note in ("N", "n")]
    resources = spark.createDataFrame([("Annotations", "ANNOTATION", "note")], S.RESOURCE_SCHEMA)
    roles = spark.createDataFrame([("editor", "IDAM", "PUBLIC", "EXPLICIT")], S.ROLE_SCHEMA)
    feed = spark.createDataFrame(rows, S.landed_schema(COLUMNS))
    batches = FeedBatches(lower, feed, spark.createDataFrame([], S.GRANT_SCHEMA), resources, roles)
    assert [r.attribute for r in batches.new_grants().collect()] == ["n"]


def test_custom_layout_loads_in_upload_order(spark):
    schema = S.landed_schema(COLUMNS)
    rows = [
        ("d1", "u1", "n", "note", None, "reads-migration-010124-00001.csv", ts(0)),
        ("d1", "u1", "n", "note", None, "reads-migration-010124-00001.csv", ts(0)),
        ("d2", "u2", "n", "nope", None, "reads-migration-010124-00001.csv", ts(0)),
        ("d1", "u1", "n", "note", None, "reads-migration-020124-00002.csv", ts(1)),
        ("d3", "u3", None, "note", "editor", "reads-migration-020124-00002.csv", ts(1)),
    ]
    feed = spark.createDataFrame(rows, schema)
    store = spark.createDataFrame([], S.GRANT_SCHEMA)
    resources = spark.createDataFrame([("Annotations", "ANNOTATION", "note")], S.RESOURCE_SCHEMA)
    roles = spark.createDataFrame([("editor", "IDAM", "PUBLIC", "EXPLICIT")], S.ROLE_SCHEMA)
    load = UploadOrderLoad([(READS, feed)], store, resources, roles)
    report = {r.src_file[-9:]: r for r in load.report().collect()}
    first, second = report["00001.csv"], report["00002.csv"]
    assert (first.file_duplicates, first.already_present, first.rejected, first.accepted, first.inserted) == (1, 0, 1, 1, 1)
    assert (second.file_duplicates, second.already_present, second.rejected, second.accepted, second.inserted) == (0, 1, 1, 0, 0)
    assert [r.resource_id for r in load.appended().collect()] == ["d1"]
