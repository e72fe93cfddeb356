"""Jobs that load every batch file alone against the store and lookups as given.

Each function takes a SparkSession and the folder holding the tables, and returns a
DataFrame. Files are independent here, so ``src_file`` is simply part of every
grouping key and all files are classified in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.functions import text as TX
from bulkload.functions.predicates import all_present
from bulkload.operators.dedupe import duplicate_sets
from bulkload.plans.classify import (
    OUTCOMES,
    FeedBatches,
    expand_copies,
    loadable,
    outcome_totals,
    reject_reason,
    union_all,
)
from bulkload.plans.feeds import FEEDS
from bulkload.session import new_run_dir
from bulkload.sources.sinks import write_table
from bulkload.sources.tables import Tables, tables


def feed_batches(t: Tables, feed: str) -> FeedBatches:
    return FeedBatches(FEEDS[feed], t.feed(feed), t.grants, t.resources, t.roles)


def _classify(spark: SparkSession, root: str, feed: str) -> DataFrame:
    b = feed_batches(tables(spark, root), feed)
    cols = list(b.spec.group_columns) + [name for name, _, _ in b.spec.derived]
    return b.classified().select("src_file", *cols, *OUTCOMES)


def classify_case_rows(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of every distinct case-role row per file."""
    return _classify(spark, root, "case")


def classify_annotation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of every distinct annotation row per file, with its derived mask."""
    return _classify(spark, root, "annotation")


def classify_grant_rows(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of every distinct trimmed, typed grant row per file."""
    return _classify(spark, root, "grant")


def _dedupe(spark: SparkSession, root: str, feed: str) -> DataFrame:
    b = feed_batches(tables(spark, root), feed)
    sets = duplicate_sets(b.groups(), b.spec.dedupe_strict)
    return sets.select("src_file", *b.spec.group_columns, "copies", "removed")


def dedupe_case_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sets of equal, NULL-free case rows inside one file that the load skips."""
    return _dedupe(spark, root, "case")


def dedupe_annotation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sets of equal annotation rows inside one file, compared on the permission text."""
    return _dedupe(spark, root, "annotation")


def dedupe_grant_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sets of equal trimmed, typed grant rows inside one file; NULL roles match each other."""
    return _dedupe(spark, root, "grant")


def skip_existing_case_rows(spark: SparkSession, root: str) -> DataFrame:
    """Case rows the store already holds on four columns, with how many stored grants match."""
    t = tables(spark, root)
    b = feed_batches(t, "case")
    present = b.classified().where(F.col("in_store") & (F.col("remaining") > 0))
    matched = (
        t.grants.select(*[F.col(s).alias(r) for r, s in b.spec.present_on])
        .where(all_present(b.spec.present_row_columns))
        .groupBy(*b.spec.present_row_columns)
        .agg(F.count(F.lit(1)).alias("matched_grants"))
    )
    return present.join(matched, list(b.spec.present_row_columns)).select(
        "src_file", *S.CASE_COLUMNS, F.col("remaining").alias("rows"), "matched_grants"
    )


def skip_existing_annotation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Annotation rows matching a stored annotation grant on six columns via the mask."""
    b = feed_batches(tables(spark, root), "annotation")
    present = b.classified().where(F.col("in_store") & (F.col("remaining") > 0))
    return present.select("src_file", *S.ANNOTATION_COLUMNS, "mask", F.col("remaining").alias("rows"))


def skip_existing_grant_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, typed grant rows equal to a stored grant on all nine columns."""
    b = feed_batches(tables(spark, root), "grant")
    present = b.classified().where(F.col("in_store") & (F.col("remaining") > 0))
    return present.select("src_file", *S.GRANT_COLUMNS, F.col("remaining").alias("rows"))


def _validate(spark: SparkSession, root: str, feed: str, flags) -> DataFrame:
    b = feed_batches(tables(spark, root), feed)
    rej = b.classified().where(F.col("rejected") > 0)
    return rej.select("src_file", *b.spec.group_columns, F.col("rejected").alias("rows"), *flags)


def validate_case_rows(spark: SparkSession, root: str) -> DataFrame:
    """Case rows quarantined for a NULL, an unknown case type or an unknown role."""
    return _validate(spark, root, "case", ["missing", "unknown_resource", "unknown_role"])


def validate_annotation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Annotation rows quarantined for a NULL or an unknown resource name."""
    return _validate(spark, root, "annotation", ["missing", "unknown_resource"])


def validate_grant_rows(spark: SparkSession, root: str) -> DataFrame:
    """Grant rows quarantined for a NULL, an unknown resource triple or an unknown role."""
    return _validate(spark, root, "grant", ["missing", "unknown_resource", "unknown_role"])


def enrich_case_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted case rows paired with every resource registered under their case type."""
    t = tables(spark, root)
    b = feed_batches(t, "case")
    accepted = b.classified().where(F.col("accepted") > 0).select("src_file", *S.CASE_COLUMNS)
    res = t.resources.select(F.col("resource_name").alias("case_type_id"), "service_name", "resource_type")
    return accepted.join(res.dropDuplicates(), "case_type_id").select(
        "src_file", *S.CASE_COLUMNS, "service_name", "resource_type"
    )


def _new_grants(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return feed_batches(tables(spark, root), feed).new_grants().select("src_file", *S.GRANT_COLUMNS)


def case_new_grants(spark: SparkSession, root: str) -> DataFrame:
    """Grants each case-role file would add to the store as given."""
    return _new_grants(spark, root, "case")


def annotation_new_grants(spark: SparkSession, root: str) -> DataFrame:
    """Grants each annotation file would add to the store as given."""
    return _new_grants(spark, root, "annotation")


def grant_new_grants(spark: SparkSession, root: str) -> DataFrame:
    """Grants each ready-made grant file would append to the store as given."""
    return _new_grants(spark, root, "grant")


def file_metrics(t: Tables, feed: str) -> DataFrame:
    """The migration metrics of every file of one feed, each loaded alone."""
    b = feed_batches(t, feed)
    classified = b.classified()
    totals = outcome_totals(classified)
    inserted = b.new_grants(classified).groupBy("src_file").agg(F.count(F.lit(1)).alias("inserted"))
    pre = t.grants.agg(F.count(F.lit(1)).alias("pre_count"))
    zero = F.lit(0).cast("bigint")
    out = (
        b.files.join(totals, "src_file", "left")
        .join(inserted, "src_file", "left")
        .crossJoin(F.broadcast(pre))
    )
    return out.select(
        "feed",
        "src_file",
        "refused",
        F.col("rows").alias("rows_read"),
        *[F.coalesce(F.col(o), zero).alias(o + "s" if o == "file_duplicate" else o) for o in OUTCOMES],
        F.coalesce(F.col("inserted"), zero).alias("inserted"),
        "pre_count",
        (F.col("pre_count") + F.coalesce(F.col("inserted"), zero)).alias("post_count"),
    )


def outcome_counts_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Migration metrics for every batch file of every feed, each loaded alone."""
    t = tables(spark, root)
    return union_all([file_metrics(t, f) for f in ("case", "annotation", "grant")])


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per file by the first rule they fail."""
    t = tables(spark, root)
    parts = []
    for feed in ("case", "annotation", "grant"):
        c = feed_batches(t, feed).classified().where(F.col("rejected") > 0)
        parts.append(
            c.groupBy(F.lit(feed).alias("feed"), "src_file", reject_reason().alias("reason")).agg(
                F.sum("rejected").cast("bigint").alias("rows")
            )
        )
    return union_all(parts)


def rejected_rows(b: FeedBatches, classified: DataFrame | None = None) -> DataFrame:
    """Every rejected copy in the feed's columns (grant rows trimmed and typed)."""
    c = classified if classified is not None else b.classified()
    rej = c.where(F.col("rejected") > 0).select("src_file", *b.spec.reject_columns, "rejected")
    return expand_copies(rej, "rejected").drop("rejected")


def top_rows_per_file(rows: DataFrame, columns, n: int = 100) -> DataFrame:
    """The first ``n`` rows of each file ordered column by column, NULLs first.

    ``row_number() <= n`` lets Spark cut each task's rows per file to ``n`` before the
    shuffle, so a file holding a large share of all rows does not overload one task.
    """
    w = Window.partitionBy("src_file").orderBy(*[F.col(c).asc_nulls_first() for c in columns])
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def sample_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Up to 100 rejected rows per batch file in a repeatable order."""
    t = tables(spark, root)
    parts = []
    for feed in ("case", "annotation", "grant"):
        b = feed_batches(t, feed)
        cols = list(b.spec.reject_columns)
        # Masks order as decimal text, like every other column.
        texts = rejected_rows(b).select("src_file", *[F.col(c).cast("string").alias(c) for c in cols])
        top = top_rows_per_file(texts, cols)
        parts.append(
            top.select(
                F.lit(feed).alias("feed"),
                "src_file",
                F.col("rank").cast("int").alias("rank"),
                F.array(*cols).alias("vals"),
            )
        )
    return union_all(parts)


def permission_conflicts_in_feed(spark: SparkSession, root: str) -> DataFrame:
    """Accepted grant rows of one file sharing the unique key with different masks."""
    b = feed_batches(tables(spark, root), "grant")
    acc = b.classified().where((F.col("accepted") > 0) & all_present(S.UNIQUE_KEY))
    grouped = acc.groupBy("src_file", *S.UNIQUE_KEY).agg(
        F.array_sort(F.collect_set("permissions")).alias("masks")
    )
    return grouped.where(F.size("masks") >= 2)


def checked_append_grant_batch(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of the store after appending one grant file's accepted rows.

    Each file's store is the given store plus its own new rows, so the counts are the
    store's own violations adjusted by the keys each file touches; no per-file copy
    of the store is ever built.
    """
    from bulkload.operators.constraints import orphan_flags

    t = tables(spark, root)
    b = feed_batches(t, "grant")
    new = b.new_grants()
    key_ok = all_present(S.UNIQUE_KEY)
    base_keys = t.grants.where(key_ok).groupBy(*S.UNIQUE_KEY).agg(F.count(F.lit(1)).alias("b"))
    base_dup = base_keys.where("b >= 2").agg(F.count(F.lit(1)).alias("base_dup"))
    flagged_store = orphan_flags(t.grants, t.resources, t.roles)
    base_orph = flagged_store.agg(
        F.sum(F.col("resource_orphan").cast("bigint")).alias("base_res"),
        F.sum(F.col("role_orphan").cast("bigint")).alias("base_role"),
    )
    new_keys = new.where(key_ok).groupBy("src_file", *S.UNIQUE_KEY).agg(F.count(F.lit(1)).alias("n"))
    touched = new_keys.join(base_keys, list(S.UNIQUE_KEY), "left").withColumn("b", F.coalesce("b", F.lit(0)))
    per_file_keys = touched.groupBy("src_file").agg(
        F.sum(((F.col("b") + F.col("n")) >= 2).cast("bigint")).alias("new_dup"),
        F.sum(((F.col("b") < 2) & ((F.col("b") + F.col("n")) >= 2)).cast("bigint")).alias("became_dup"),
    )
    new_flags = orphan_flags(new, t.resources, t.roles).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("appended"),
        F.sum(F.col("resource_orphan").cast("bigint")).alias("new_res"),
        F.sum(F.col("role_orphan").cast("bigint")).alias("new_role"),
    )
    zero = F.lit(0).cast("bigint")
    out = (
        b.files.select("src_file")
        .join(new_flags, "src_file", "left")
        .join(per_file_keys, "src_file", "left")
        .crossJoin(F.broadcast(base_dup))
        .crossJoin(F.broadcast(base_orph))
    )
    def c(name):
        return F.coalesce(F.col(name), zero)

    return out.select(
        "src_file",
        c("appended").alias("appended"),
        (c("base_dup") + c("became_dup")).alias("duplicated_keys"),
        c("new_dup").alias("new_duplicated_keys"),
        (c("base_res") + c("new_res")).alias("resource_orphans"),
        (c("base_role") + c("new_role")).alias("role_orphans"),
    )


def stage_typed_grant_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Grant rows typed as the load types them (integer permissions), untrimmed; refused files dropped.

    The refused files are listed with the failing column in ``refused_files`` under ``out``,
    by default a fresh folder.
    """
    t = tables(spark, root)
    b = feed_batches(t, "grant")
    refused = b.files.where("refused").select("src_file", F.col("reason").alias("column"))
    write_table(refused, f"{out or new_run_dir(spark, 'stage-grant')}/refused_files")
    return loadable(t.grant_feed, b.files).select(
        *[TX.parse_int32(F.col(c)).alias(c) if c == "permissions" else F.col(c) for c in S.GRANT_COLUMNS],
        "src_file",
    )


def trim_grant_feed(spark: SparkSession, root: str) -> DataFrame:
    """Grant rows with seven columns stripped of U+0020 at both ends; text otherwise unchanged."""
    g = tables(spark, root).grant_feed
    return g.select(
        *[TX.trim_spaces(F.col(c)).alias(c) if c in S.GRANT_TRIMMED else F.col(c) for c in S.GRANT_COLUMNS],
        "src_file",
    )


def annotation_permission_mask(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct permission text with the mask the annotation load derives and its row count."""
    a = tables(spark, root).annotation_feed
    g = a.groupBy("permissions").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("permissions", TX.permission_mask(F.col("permissions")).alias("mask"), "rows")


def permission_text_variants(spark: SparkSession, root: str) -> DataFrame:
    """Masks with the distinct texts that yield them: texts that collapse into one grant."""
    masks = annotation_permission_mask(spark, root).where(F.col("permissions").isNotNull())
    return masks.groupBy("mask").agg(
        F.array_sort(F.collect_list("permissions")).alias("texts"),
        F.sum("rows").cast("bigint").alias("rows"),
    )



# Reference SQL (DuckDB dialect, tables as views under their names) for the tests.
ANNOTATION_PERMISSION_MASK_SQL = """
SELECT permissions,
       CAST((CASE WHEN permissions LIKE '%CREATE%' THEN 1 ELSE 0 END)
          + (CASE WHEN permissions LIKE '%READ%' THEN 2 ELSE 0 END)
          + (CASE WHEN permissions LIKE '%UPDATE%' THEN 4 ELSE 0 END)
          + (CASE WHEN permissions LIKE '%DELETE%' THEN 8 ELSE 0 END) AS INTEGER) AS mask,
       COUNT(*) AS rows
FROM annotation_feed GROUP BY ALL
"""

DEDUPE_CASE_ROWS_SQL = """
SELECT src_file, case_data_id, case_type_id, user_id, case_role, COUNT(*) AS copies, COUNT(*) - 1 AS removed
FROM case_feed
WHERE case_data_id IS NOT NULL AND case_type_id IS NOT NULL AND user_id IS NOT NULL AND case_role IS NOT NULL
GROUP BY ALL HAVING COUNT(*) > 1
"""

REFERENCE_SQL = {
    "annotation_permission_mask": ANNOTATION_PERMISSION_MASK_SQL,
    "dedupe_case_rows": DEDUPE_CASE_ROWS_SQL,
}

CLASSIFY_CASE_ROWS_SQL = """
WITH g AS (
  SELECT src_file, case_data_id, case_type_id, user_id, case_role, COUNT(*) AS copies FROM case_feed GROUP BY ALL),
d AS (
  SELECT *, CASE WHEN case_data_id IS NOT NULL AND case_type_id IS NOT NULL AND user_id IS NOT NULL
                  AND case_role IS NOT NULL THEN copies - 1 ELSE 0 END AS dup FROM g),
p AS (
  SELECT *, copies - dup AS rem,
    EXISTS (SELECT 1 FROM access_grants s WHERE s.resource_id = d.case_data_id AND s.resource_name = d.case_type_id
            AND s.accessor_id = d.user_id AND s.relationship = d.case_role) AS present,
    COALESCE(case_data_id IS NULL OR case_type_id IS NULL OR user_id IS NULL OR case_role IS NULL
      OR case_type_id NOT IN (SELECT resource_name FROM resource_defs)
      OR case_role NOT IN (SELECT role_name FROM role_defs), FALSE) AS bad
  FROM d)
SELECT src_file, case_data_id, case_type_id, user_id, case_role, dup AS file_duplicate,
  CASE WHEN present THEN rem ELSE 0 END AS already_present,
  CASE WHEN NOT present AND bad THEN rem ELSE 0 END AS rejected,
  CASE WHEN NOT present AND NOT bad THEN rem ELSE 0 END AS accepted
FROM p
"""

CLASSIFY_ANNOTATION_ROWS_SQL = """
WITH refused AS (SELECT DISTINCT src_file FROM annotation_feed WHERE accessor_type IS NOT NULL AND accessor_type <> 'USER'),
g AS (
  SELECT src_file, document_id, accessor_type, user_id, annotation_id, permissions, resource_name, COUNT(*) AS copies
  FROM annotation_feed WHERE src_file NOT IN (SELECT src_file FROM refused) GROUP BY ALL),
m AS (
  SELECT *, CAST((CASE WHEN permissions LIKE '%CREATE%' THEN 1 ELSE 0 END) + (CASE WHEN permissions LIKE '%READ%' THEN 2 ELSE 0 END)
      + (CASE WHEN permissions LIKE '%UPDATE%' THEN 4 ELSE 0 END) + (CASE WHEN permissions LIKE '%DELETE%' THEN 8 ELSE 0 END) AS INTEGER) AS mask,
    CASE WHEN document_id IS NOT NULL AND accessor_type IS NOT NULL AND user_id IS NOT NULL AND annotation_id IS NOT NULL
          AND permissions IS NOT NULL AND resource_name IS NOT NULL THEN copies - 1 ELSE 0 END AS dup
  FROM g),
p AS (
  SELECT *, copies - dup AS rem,
    EXISTS (SELECT 1 FROM access_grants s WHERE s.resource_type = 'ANNOTATION' AND s.resource_id = m.document_id
            AND s.accessor_type = m.accessor_type AND s.accessor_id = m.user_id AND s.attribute = m.annotation_id
            AND s.permissions = m.mask AND s.resource_name = m.resource_name) AS present,
    COALESCE(document_id IS NULL OR accessor_type IS NULL OR user_id IS NULL OR annotation_id IS NULL
      OR permissions IS NULL OR resource_name IS NULL
      OR resource_name NOT IN (SELECT resource_name FROM resource_defs), FALSE) AS bad
  FROM m)
SELECT src_file, document_id, accessor_type, user_id, annotation_id, permissions, resource_name, mask,
  dup AS file_duplicate,
  CASE WHEN present THEN rem ELSE 0 END AS already_present,
  CASE WHEN NOT present AND bad THEN rem ELSE 0 END AS rejected,
  CASE WHEN NOT present AND NOT bad THEN rem ELSE 0 END AS accepted
FROM p
"""

REFERENCE_SQL["classify_case_rows"] = CLASSIFY_CASE_ROWS_SQL
REFERENCE_SQL["classify_annotation_rows"] = CLASSIFY_ANNOTATION_ROWS_SQL

CLASSIFY_GRANT_ROWS_SQL = """
WITH raw AS (
  SELECT *, regexp_full_match(permissions, '[ \\t\\n\\r\\f\\v]*[+-]?[0-9]+[ \\t\\n\\r\\f\\v]*') AS int_shape FROM grant_feed),
refused AS (
  SELECT DISTINCT src_file FROM raw
  WHERE (accessor_type IS NOT NULL AND accessor_type <> 'USER')
     OR (permissions IS NOT NULL AND (NOT int_shape
         OR TRY_CAST(trim(permissions, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS HUGEINT)
            NOT BETWEEN -2147483648 AND 2147483647))),
t AS (
  SELECT src_file, trim(resource_id, ' ') AS resource_id, accessor_type, trim(accessor_id, ' ') AS accessor_id,
         trim(attribute, ' ') AS attribute,
         CAST(TRY_CAST(trim(permissions, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS HUGEINT) AS INTEGER) AS permissions,
         trim(service_name, ' ') AS service_name, trim(resource_name, ' ') AS resource_name,
         trim(resource_type, ' ') AS resource_type, trim(relationship, ' ') AS relationship
  FROM raw WHERE src_file NOT IN (SELECT src_file FROM refused)),
g AS (SELECT *, COUNT(*) AS copies FROM t GROUP BY ALL),
d AS (
  SELECT *, CASE WHEN resource_id IS NOT NULL AND accessor_type IS NOT NULL AND accessor_id IS NOT NULL
       AND attribute IS NOT NULL AND permissions IS NOT NULL AND service_name IS NOT NULL
       AND resource_name IS NOT NULL AND resource_type IS NOT NULL THEN copies - 1 ELSE 0 END AS dup FROM g),
p AS (
  SELECT *, copies - dup AS rem,
    EXISTS (SELECT 1 FROM access_grants s WHERE s.resource_id = d.resource_id AND s.accessor_type = d.accessor_type
            AND s.accessor_id = d.accessor_id AND s.attribute = d.attribute AND s.permissions = d.permissions
            AND s.service_name = d.service_name AND s.resource_name = d.resource_name
            AND s.resource_type = d.resource_type AND s.relationship IS NOT DISTINCT FROM d.relationship) AS present,
    COALESCE(resource_id IS NULL OR accessor_type IS NULL OR accessor_id IS NULL OR attribute IS NULL
      OR permissions IS NULL OR service_name IS NULL OR resource_name IS NULL OR resource_type IS NULL
      OR NOT EXISTS (SELECT 1 FROM resource_defs r WHERE r.service_name = d.service_name
                     AND r.resource_type = d.resource_type AND r.resource_name = d.resource_name)
      OR (relationship IS NOT NULL AND relationship NOT IN (SELECT role_name FROM role_defs)), FALSE) AS bad
  FROM d)
SELECT src_file, resource_id, accessor_type, accessor_id, attribute, permissions, service_name, resource_name,
  resource_type, relationship, dup AS file_duplicate,
  CASE WHEN present THEN rem ELSE 0 END AS already_present,
  CASE WHEN NOT present AND bad THEN rem ELSE 0 END AS rejected,
  CASE WHEN NOT present AND NOT bad THEN rem ELSE 0 END AS accepted
FROM p
"""

REFERENCE_SQL["classify_grant_rows"] = CLASSIFY_GRANT_ROWS_SQL

OUTCOME_COUNTS_PER_FILE_SQL = f"""
WITH cc AS ({CLASSIFY_CASE_ROWS_SQL}), ca AS ({CLASSIFY_ANNOTATION_ROWS_SQL}), cg AS ({CLASSIFY_GRANT_ROWS_SQL}),
files AS (
  SELECT 'case' AS feed, src_file, COUNT(*) AS rows_read, FALSE AS refused FROM case_feed GROUP BY ALL
  UNION ALL SELECT 'annotation', src_file, COUNT(*), src_file NOT IN (SELECT src_file FROM ca) FROM annotation_feed GROUP BY ALL
  UNION ALL SELECT 'grant', src_file, COUNT(*), src_file NOT IN (SELECT src_file FROM cg) FROM grant_feed GROUP BY ALL),
outcomes AS (
  SELECT src_file, file_duplicate, already_present, rejected, accepted FROM cc
  UNION ALL SELECT src_file, file_duplicate, already_present, rejected, accepted FROM ca
  UNION ALL SELECT src_file, file_duplicate, already_present, rejected, accepted FROM cg),
tot AS (
  SELECT src_file, SUM(file_duplicate) AS fd, SUM(already_present) AS ap, SUM(rejected) AS rj, SUM(accepted) AS ac
  FROM outcomes GROUP BY ALL),
ins AS (
  SELECT src_file, COUNT(*) AS inserted FROM (
    SELECT DISTINCT c.src_file, c.case_data_id, c.user_id, c.case_type_id, c.case_role, r.service_name, r.resource_type
    FROM cc c JOIN resource_defs r ON r.resource_name = c.case_type_id WHERE c.accepted > 0) GROUP BY ALL
  UNION ALL
  SELECT src_file, COUNT(*) FROM (
    SELECT DISTINCT src_file, document_id, accessor_type, user_id, annotation_id, mask, resource_name FROM ca WHERE accepted > 0)
  GROUP BY ALL
  UNION ALL SELECT src_file, SUM(accepted) FROM cg GROUP BY ALL),
pre AS (SELECT COUNT(*) AS pre_count FROM access_grants)
SELECT f.feed, f.src_file, f.refused, f.rows_read, COALESCE(tot.fd, 0) AS file_duplicates,
  COALESCE(tot.ap, 0) AS already_present, COALESCE(tot.rj, 0) AS rejected, COALESCE(tot.ac, 0) AS accepted,
  COALESCE(ins.inserted, 0) AS inserted, pre.pre_count, pre.pre_count + COALESCE(ins.inserted, 0) AS post_count
FROM files f LEFT JOIN tot ON tot.src_file = f.src_file LEFT JOIN ins ON ins.src_file = f.src_file CROSS JOIN pre
"""

REFERENCE_SQL["outcome_counts_per_file"] = OUTCOME_COUNTS_PER_FILE_SQL

_GRANT_COLS_SQL = "resource_id, accessor_type, accessor_id, attribute, permissions, service_name, resource_name, resource_type, relationship"

SKIP_EXISTING_GRANT_ROWS_SQL = f"""
WITH cg AS ({CLASSIFY_GRANT_ROWS_SQL})
SELECT src_file, {_GRANT_COLS_SQL}, already_present AS rows FROM cg WHERE already_present > 0
"""

SKIP_EXISTING_ANNOTATION_ROWS_SQL = f"""
WITH ca AS ({CLASSIFY_ANNOTATION_ROWS_SQL})
SELECT src_file, document_id, accessor_type, user_id, annotation_id, permissions, resource_name, mask,
       already_present AS rows
FROM ca WHERE already_present > 0
"""

DEDUPE_GRANT_ROWS_SQL = f"""
WITH cg AS ({CLASSIFY_GRANT_ROWS_SQL})
SELECT src_file, {_GRANT_COLS_SQL}, file_duplicate + 1 AS copies, file_duplicate AS removed FROM cg WHERE file_duplicate > 0
"""

DEDUPE_ANNOTATION_ROWS_SQL = f"""
WITH ca AS ({CLASSIFY_ANNOTATION_ROWS_SQL})
SELECT src_file, document_id, accessor_type, user_id, annotation_id, permissions, resource_name,
       file_duplicate + 1 AS copies, file_duplicate AS removed
FROM ca WHERE file_duplicate > 0
"""

GRANT_NEW_GRANTS_SQL = f"""
WITH cg AS ({CLASSIFY_GRANT_ROWS_SQL})
SELECT src_file, {_GRANT_COLS_SQL} FROM cg WHERE accepted > 0
"""

ANNOTATION_NEW_GRANTS_SQL = f"""
WITH ca AS ({CLASSIFY_ANNOTATION_ROWS_SQL})
SELECT DISTINCT src_file, document_id AS resource_id, accessor_type, user_id AS accessor_id, annotation_id AS attribute,
       mask AS permissions, 'Annotations' AS service_name, resource_name, 'ANNOTATION' AS resource_type,
       CAST(NULL AS VARCHAR) AS relationship
FROM ca WHERE accepted > 0
"""

ENRICH_CASE_ROWS_SQL = f"""
WITH cc AS ({CLASSIFY_CASE_ROWS_SQL})
SELECT DISTINCT c.src_file, c.case_data_id, c.case_type_id, c.user_id, c.case_role, r.service_name, r.resource_type
FROM cc c JOIN resource_defs r ON r.resource_name = c.case_type_id WHERE c.accepted > 0
"""

CASE_NEW_GRANTS_SQL = f"""
WITH e AS ({ENRICH_CASE_ROWS_SQL})
SELECT DISTINCT src_file, case_data_id AS resource_id, 'USER' AS accessor_type, user_id AS accessor_id, '' AS attribute,
       0 AS permissions, service_name, case_type_id AS resource_name, resource_type, case_role AS relationship
FROM e
EXCEPT
SELECT src_file, g.resource_id, g.accessor_type, g.accessor_id, g.attribute, g.permissions, g.service_name,
       g.resource_name, g.resource_type, g.relationship
FROM access_grants g, (SELECT DISTINCT src_file FROM case_feed)
"""

REFERENCE_SQL.update(
    {
        "skip_existing_grant_rows": SKIP_EXISTING_GRANT_ROWS_SQL,
        "skip_existing_annotation_rows": SKIP_EXISTING_ANNOTATION_ROWS_SQL,
        "dedupe_grant_rows": DEDUPE_GRANT_ROWS_SQL,
        "dedupe_annotation_rows": DEDUPE_ANNOTATION_ROWS_SQL,
        "grant_new_grants": GRANT_NEW_GRANTS_SQL,
        "annotation_new_grants": ANNOTATION_NEW_GRANTS_SQL,
        "enrich_case_rows": ENRICH_CASE_ROWS_SQL,
        "case_new_grants": CASE_NEW_GRANTS_SQL,
    }
)

VALIDATE_CASE_ROWS_SQL = f"""
WITH cc AS ({CLASSIFY_CASE_ROWS_SQL})
SELECT src_file, case_data_id, case_type_id, user_id, case_role, rejected AS rows,
  (case_data_id IS NULL OR case_type_id IS NULL OR user_id IS NULL OR case_role IS NULL) AS missing,
  COALESCE(case_type_id IS NOT NULL AND case_type_id NOT IN (SELECT resource_name FROM resource_defs), FALSE) AS unknown_resource,
  COALESCE(case_role IS NOT NULL AND case_role NOT IN (SELECT role_name FROM role_defs), FALSE) AS unknown_role
FROM cc WHERE rejected > 0
"""

VALIDATE_ANNOTATION_ROWS_SQL = f"""
WITH ca AS ({CLASSIFY_ANNOTATION_ROWS_SQL})
SELECT src_file, document_id, accessor_type, user_id, annotation_id, permissions, resource_name, rejected AS rows,
  (document_id IS NULL OR accessor_type IS NULL OR user_id IS NULL OR annotation_id IS NULL OR permissions IS NULL
   OR resource_name IS NULL) AS missing,
  COALESCE(resource_name IS NOT NULL AND resource_name NOT IN (SELECT resource_name FROM resource_defs), FALSE) AS unknown_resource
FROM ca WHERE rejected > 0
"""

VALIDATE_GRANT_ROWS_SQL = f"""
WITH cg AS ({CLASSIFY_GRANT_ROWS_SQL})
SELECT src_file, {_GRANT_COLS_SQL}, rejected AS rows,
  (resource_id IS NULL OR accessor_type IS NULL OR accessor_id IS NULL OR attribute IS NULL OR permissions IS NULL
   OR service_name IS NULL OR resource_name IS NULL OR resource_type IS NULL) AS missing,
  (service_name IS NOT NULL AND resource_type IS NOT NULL AND resource_name IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM resource_defs r WHERE r.service_name = cg.service_name
                   AND r.resource_type = cg.resource_type AND r.resource_name = cg.resource_name)) AS unknown_resource,
  COALESCE(relationship IS NOT NULL AND relationship NOT IN (SELECT role_name FROM role_defs), FALSE) AS unknown_role
FROM cg WHERE rejected > 0
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH v AS (
  SELECT 'case' AS feed, src_file, rows, missing, unknown_resource, unknown_role FROM ({VALIDATE_CASE_ROWS_SQL})
  UNION ALL SELECT 'annotation', src_file, rows, missing, unknown_resource, FALSE FROM ({VALIDATE_ANNOTATION_ROWS_SQL})
  UNION ALL SELECT 'grant', src_file, rows, missing, unknown_resource, unknown_role FROM ({VALIDATE_GRANT_ROWS_SQL}))
SELECT feed, src_file,
  CASE WHEN missing THEN 'missing' WHEN unknown_resource THEN 'unknown_resource' ELSE 'unknown_role' END AS reason,
  SUM(rows) AS rows
FROM v GROUP BY ALL
"""

REFERENCE_SQL.update(
    {
        "validate_case_rows": VALIDATE_CASE_ROWS_SQL,
        "validate_annotation_rows": VALIDATE_ANNOTATION_ROWS_SQL,
        "validate_grant_rows": VALIDATE_GRANT_ROWS_SQL,
        "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    }
)

# Grant files the load refuses: a bad enum label or a permissions text that is not a 32-bit integer.
GRANT_REFUSED_FILES_SQL = """
SELECT DISTINCT src_file FROM grant_feed
WHERE (accessor_type IS NOT NULL AND accessor_type <> 'USER')
   OR (permissions IS NOT NULL AND (NOT regexp_full_match(permissions, '[ \\t\\n\\r\\f\\v]*[+-]?[0-9]+[ \\t\\n\\r\\f\\v]*')
       OR TRY_CAST(trim(permissions, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS HUGEINT)
          NOT BETWEEN -2147483648 AND 2147483647))
"""

TRIM_GRANT_FEED_SQL = """
SELECT trim(resource_id, ' ') AS resource_id, accessor_type, trim(accessor_id, ' ') AS accessor_id,
       trim(attribute, ' ') AS attribute, permissions, trim(service_name, ' ') AS service_name,
       trim(resource_name, ' ') AS resource_name, trim(resource_type, ' ') AS resource_type,
       trim(relationship, ' ') AS relationship, src_file
FROM grant_feed
"""

STAGE_TYPED_GRANT_FEED_SQL = f"""
SELECT resource_id, accessor_type, accessor_id, attribute,
       CAST(TRY_CAST(trim(permissions, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS HUGEINT) AS INTEGER) AS permissions,
       service_name, resource_name, resource_type, relationship, src_file
FROM grant_feed WHERE src_file NOT IN ({GRANT_REFUSED_FILES_SQL})
"""

PERMISSION_TEXT_VARIANTS_SQL = f"""
SELECT mask, list_sort(list(permissions)) AS texts, SUM(rows) AS rows
FROM ({ANNOTATION_PERMISSION_MASK_SQL}) WHERE permissions IS NOT NULL GROUP BY ALL
"""

SKIP_EXISTING_CASE_ROWS_SQL = f"""
WITH cc AS ({CLASSIFY_CASE_ROWS_SQL}),
m AS (SELECT resource_id, resource_name, accessor_id, relationship, COUNT(*) AS matched_grants FROM access_grants GROUP BY ALL)
SELECT cc.src_file, cc.case_data_id, cc.case_type_id, cc.user_id, cc.case_role, cc.already_present AS rows, m.matched_grants
FROM cc JOIN m ON m.resource_id = cc.case_data_id AND m.resource_name = cc.case_type_id
  AND m.accessor_id = cc.user_id AND m.relationship = cc.case_role
WHERE cc.already_present > 0
"""

REFERENCE_SQL.update(
    {
        "trim_grant_feed": TRIM_GRANT_FEED_SQL,
        "stage_typed_grant_feed": STAGE_TYPED_GRANT_FEED_SQL,
        "permission_text_variants": PERMISSION_TEXT_VARIANTS_SQL,
        "skip_existing_case_rows": SKIP_EXISTING_CASE_ROWS_SQL,
    }
)
