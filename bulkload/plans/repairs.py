"""Jobs that repair a store: withdraw a file, restore constraints, load corrected rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.functions.predicates import all_present
from bulkload.operators.constraints import orphan_flags
from bulkload.operators.lookups import flag_unknown
from bulkload.plans.classify import expand_copies, union_all
from bulkload.plans.feeds import CASE, FEEDS
from bulkload.plans.loads import plan_load
from bulkload.plans.migration import UnknownBatch
from bulkload.plans.store_review import near_match
from bulkload.plans.upload_order import UploadOrderLoad
from bulkload.session import cut_lineage, new_run_dir
from bulkload.sources.sinks import missing_grants, write_table
from bulkload.sources.tables import tables

#: Name under which corrected rows load; it is no batch file's name.
CORRECTED = "corrected-rejects"


def withdraw_batch_file(spark: SparkSession, root: str, file_name: str | None = None) -> DataFrame:
    """Grants that the store loses or gains if one batch file had never arrived.

    By default the file received first. ``change`` is 'removed' for grants that only the
    file's load brought, and 'added' for those that a later run skipped because of it.
    Grants stored before any load stay. Written under the run's folder: ``store`` (the
    store after the withdrawal), ``changes`` and ``report`` (their number by kind).
    """
    t, out = tables(spark, root), new_run_dir(spark, "withdraw")
    before = plan_load(t)
    if file_name is None:
        first = before.files.orderBy("run_no").first()
        file_name = first and first["src_file"]
    elif before.files.where(F.col("src_file") == file_name).isEmpty():
        raise UnknownBatch(file_name)
    others = [(spec, t.feed(name).where(F.col("src_file") != file_name)) for name, spec in FEEDS.items()]
    after = UploadOrderLoad(others, t.grants, t.resources, t.roles)

    write_table(after.store_after(), f"{out}/store")
    sides = ((before, "removed"), (after, "added"))
    grants = union_all([load.appended().select(*S.GRANT_COLUMNS, F.lit(change).alias("change")) for load, change in sides])
    # Grants that both loads bring cancel out; the few others are looked up among stored grants of their resources.
    met = grants.groupBy(*S.GRANT_COLUMNS).agg(F.min("change").alias("change"), F.max("change").alias("_other"))
    only = cut_lineage(met.where(F.col("change") == F.col("_other")).drop("_other"))
    named = only.select(F.col("resource_id").alias("_id"))
    stored = t.grants.join(named, F.col("resource_id").eqNullSafe(F.col("_id")), "left_semi")
    changes = union_all([missing_grants(only.where(F.col("change") == c), stored).withColumn("change", F.lit(c)) for _, c in sides])
    write_table(changes, f"{out}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{out}/changes")
    write_table(changes.groupBy("change").count(), f"{out}/report")
    return changes


def judge_grants(grants: DataFrame, resources: DataFrame, roles: DataFrame) -> DataFrame:
    """Every grant row with ``fault``, the first reason that keeps a constraint from holding, or NULL.

    'resource': the resource triple is not registered. 'role': the role is not. 'mask':
    rows of the same unique key disagree on permissions, so all of them are at fault.
    'copy': the row repeats another one, which stays. A NULL role never conflicts.
    """
    # Repeats become one row with their number before rows of one key meet.
    flagged = orphan_flags(grants, resources, roles)
    distinct = flagged.groupBy(*S.GRANT_COLUMNS, "resource_orphan", "role_orphan").agg(F.count(F.lit(1)).alias("copies"))
    masks = F.count(F.lit(1)).over(Window.partitionBy(*S.UNIQUE_KEY))
    named = F.col("relationship").isNotNull()
    fault = (
        F.when(F.col("resource_orphan"), F.lit("resource"))
        .when(F.col("role_orphan"), F.lit("role"))
        .when(named & (F.col("masks") > 1), F.lit("mask"))
    )
    judged = cut_lineage(distinct.withColumn("masks", masks).select(*S.GRANT_COLUMNS, "copies", fault.alias("fault")))
    repeats = expand_copies(judged.withColumn("copies", F.col("copies") - 1), "copies")
    again = F.coalesce("fault", F.when(named, F.lit("copy")))
    return judged.drop("copies").unionByName(repeats.drop("copies").withColumn("fault", again))


def restore_store_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Set aside the stored grants that keep the unique and foreign keys from being added again.

    Written under the run's folder: ``store`` (rows that stay), ``quarantine`` (the others
    with their fault) and ``report`` (rows by fault). Returns both kinds of rows.
    """
    t, out = tables(spark, root), new_run_dir(spark, "restore-constraints")
    judged = cut_lineage(judge_grants(t.grants, t.resources, t.roles))
    write_table(judged.where("fault IS NULL").drop("fault"), f"{out}/store")
    write_table(judged.where("fault IS NOT NULL"), f"{out}/quarantine")
    write_table(judged.groupBy("fault").count(), f"{out}/report")
    return judged


def _corrected(rows: DataFrame, column: str, registered: DataFrame, name: str) -> DataFrame:
    """Replace unregistered values by the registered name they resemble, or by NULL without one."""
    flagged = near_match(flag_unknown(rows, column, registered, name, "unknown"), column, registered, name)
    value = F.when(F.col("unknown"), F.col("near_match")).otherwise(F.col(column))
    return flagged.withColumn(column, value).drop("unknown", "near_match")


def reload_corrected_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Correct rejected case rows whose names differ from registered ones by case or outer space, and load them.

    The corrected rows of all runs form one further run against the store that the case
    load leaves. Returns the grants it appends. Written under the run's folder:
    ``still_rejected`` (rows that can't be corrected, as they were sent) and the outputs
    of ``UploadOrderLoad.write``, the grant store and the run's report among them.
    """
    t, out = tables(spark, root), new_run_dir(spark, "reload-corrected")
    load = plan_load(t, ("case",))
    sent = [F.col(c).alias(f"sent {c}") for c in S.CASE_COLUMNS]
    rows = load.rejects("case").select(*S.CASE_COLUMNS, *sent)
    rows = _corrected(rows, "case_type_id", t.resources, "resource_name")
    rows = cut_lineage(_corrected(rows, "case_role", t.roles, "role_name"))
    complete = all_present(S.CASE_COLUMNS)
    write_table(rows.where(~complete).select(*(F.col(f"sent {c}").alias(c) for c in S.CASE_COLUMNS)), f"{out}/still_rejected")
    again = rows.where(complete).select(
        *S.CASE_COLUMNS, F.lit(CORRECTED).alias(S.SRC_FILE), F.current_timestamp().alias(S.RECEIVED_AT)
    )
    run = UploadOrderLoad([(CASE, again)], load.store_after(), t.resources, t.roles)
    run.write(out, f"{out}/store")
    return run.appended().select(*S.GRANT_COLUMNS)


# Reference SQL (DuckDB dialect, tables as views under their names) for the tests.
RESTORE_STORE_CONSTRAINTS_SQL = """
WITH g AS (
  SELECT *, ROW_NUMBER() OVER same AS nth, MIN(permissions) OVER key <> MAX(permissions) OVER key AS mixed FROM access_grants
  WINDOW key AS (PARTITION BY resource_id, accessor_type, accessor_id, attribute, service_name, resource_name, resource_type, relationship),
         same AS (PARTITION BY resource_id, accessor_type, accessor_id, attribute, permissions, service_name, resource_name, resource_type, relationship))
SELECT resource_id, accessor_type, accessor_id, attribute, permissions, service_name, resource_name, resource_type, relationship,
  CASE WHEN (service_name, resource_type, resource_name) NOT IN (SELECT (service_name, resource_type, resource_name) FROM resource_defs) THEN 'resource'
       WHEN relationship IS NULL THEN NULL
       WHEN relationship NOT IN (SELECT role_name FROM role_defs) THEN 'role'
       WHEN mixed THEN 'mask' WHEN nth > 1 THEN 'copy' END AS fault
FROM g
"""

REFERENCE_SQL = {"restore_store_constraints": RESTORE_STORE_CONSTRAINTS_SQL}
