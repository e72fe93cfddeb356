"""Bring stored permissions up to date with the grant feed: the newest batch decides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.functions import text as TX
from bulkload.plans.batch import feed_batches
from bulkload.plans.classify import flag_validity, pack_ids, unpack_ids
from bulkload.session import bounded_broadcast, cut_lineage, new_run_dir
from bulkload.sources.sinks import write_table
from bulkload.sources.tables import tables

#: What a permission mask belongs to, in the order of a grant's columns.
GRANT_KEY = tuple(c for c in S.GRANT_COLUMNS if c != "permissions")


def of_keys(rows: DataFrame, keys: DataFrame, columns=GRANT_KEY, how: str = "left_semi") -> DataFrame:
    """Rows whose key is among ``keys`` (or, with "left_anti", is not); NULL equals NULL."""
    return rows.join(keys, [rows[c].eqNullSafe(keys[c]) for c in columns], how)


def apply_permission_changes(spark: SparkSession, root: str, out: str | None = None, store: DataFrame | None = None) -> DataFrame:
    """Grants whose stored masks are not the one that the newest grant file sets for them.

    Valid rows of files that are not refused set masks. A file that gives one grant several
    masks sets none for it. Newest is the latest batch date, then the latest upload, then the
    greatest name, so a late upload undoes nothing newer. ``store`` (by default the table
    ``access_grants``) is older than every file. Running again on the new store gives no rows.

    Written under ``out`` (by default a fresh folder): ``store`` (one row for each grant that
    a file decides, all others unchanged), ``history`` (replaced rows with the file that
    replaced them), ``set_aside`` (rows of grants with several masks in a file) and ``refused_files``.
    """
    t, out = tables(spark, root), out or new_run_dir(spark, "permission-changes")
    # Ids stay packed until rows are written.
    store = pack_ids(t.grants if store is None else store, S.ID_COLUMNS)
    feed = feed_batches(t, "grant")
    write_table(feed.files.where("refused").select("src_file", "reason"), f"{out}/refused_files")
    rows = pack_ids(feed.typed_rows(), S.ID_COLUMNS).groupBy("src_file", *S.GRANT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    valid = cut_lineage(flag_validity(feed.spec, rows, t.resources, t.roles).where(~F.col("invalid")).select(*rows.columns))

    masks = valid.groupBy("src_file", *GRANT_KEY).agg(F.min("permissions").alias("permissions"), F.max("permissions").alias("most"))
    several = masks.where(F.col("permissions") != F.col("most"))
    write_table(unpack_ids(of_keys(valid, several, ("src_file", *GRANT_KEY)), S.ID_COLUMNS), f"{out}/set_aside")

    age = feed.files.select("src_file", TX.batch_date(F.col("src_file")).alias("batch_date"), "received_at")
    newest = F.struct("batch_date", "received_at", "src_file", "permissions")
    setting = masks.where(F.col("permissions") == F.col("most")).join(bounded_broadcast(age, 1_000_000), "src_file")
    # Stored and decided masks meet in one grouping, which also takes NULL roles as equal.
    sides = setting.select(*GRANT_KEY, newest.alias("newest"), F.lit(None).cast("int").alias("old")).unionByName(
        store.select(*GRANT_KEY, F.lit(None).cast(setting.select(newest.alias("s")).schema["s"].dataType).alias("newest"), F.col("permissions").alias("old"))
    )
    met = sides.groupBy(*GRANT_KEY).agg(F.max("newest").alias("newest"), F.array_sort(F.collect_set("old")).alias("old_masks"))
    decided = cut_lineage(met.where("newest IS NOT NULL").select(*GRANT_KEY, "old_masks", "newest.permissions", "newest.src_file"))
    changes = decided.where(F.col("old_masks") != F.array("permissions"))

    kept = of_keys(store, decided, how="left_anti").unionByName(decided.select(*S.GRANT_COLUMNS))
    write_table(unpack_ids(kept, S.ID_COLUMNS), f"{out}/store")
    replaced = changes.select(*[F.col(c).alias(f"_{c}") for c in GRANT_KEY], F.col("permissions").alias("_new"), F.col("src_file").alias("replaced_by"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GRANT_KEY]
    history = store.join(replaced, [*same, F.col("permissions") != F.col("_new")]).select(*S.GRANT_COLUMNS, "replaced_by")
    write_table(unpack_ids(history, S.ID_COLUMNS), f"{out}/history")
    return unpack_ids(changes, S.ID_COLUMNS)
