"""Profiles of the landed batch files: manifest, lateness, repeats and dirty values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.functions import text as TX
from bulkload.operators.ordering import running_sum
from bulkload.plans.classify import landed_files, union_all
from bulkload.plans.feeds import FEEDS
from bulkload.sources.tables import Tables, tables

FEED_ORDER = ("case", "annotation", "grant")
#: Days since 1970 that batch dates can take need this many bits (until the year 2149).
DATE_BITS = 16
FEED_COLUMNS = {"case": S.CASE_COLUMNS, "annotation": S.ANNOTATION_COLUMNS, "grant": S.GRANT_COLUMNS}


def manifest(t: Tables) -> DataFrame:
    """One row per landed file of every feed with its batch date, upload time and row count."""
    parts = []
    for feed in FEED_ORDER:
        f = t.feed(feed).groupBy("src_file").agg(
            F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("rows")
        )
        parts.append(f.withColumn("feed", F.lit(feed)))
    out = union_all(parts).withColumn("batch_date", TX.batch_date(F.col("src_file")))
    return out.withColumn(
        "delay_days", F.datediff(TX.utc_date(F.col("received_at")), F.col("batch_date")).cast("int")
    )


def batch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every landed batch file with its batch date, upload time, row count and delay in days."""
    return manifest(tables(spark, root)).select("feed", "src_file", "batch_date", "received_at", "rows", "delay_days")


def late_batches(spark: SparkSession, root: str) -> DataFrame:
    """Files that arrived after a file of the same feed with a later batch date."""
    return overtaken_files(manifest(tables(spark, root)).select("feed", "src_file", "batch_date", "received_at"))


def overtaken_files(files: DataFrame) -> DataFrame:
    """``files`` that others of their feed overtook: a later ``batch_date``, an earlier ``received_at``.

    ``overtaken_by`` counts those others. Files without a batch date or upload time overtake
    nothing and aren't overtaken. All dates after a given one fall into at most one block of
    1, 2, 4, ... days each. For each length a file is either counted in its block or asks for
    the count of the next one, so it costs ``DATE_BITS`` rows however many dates there are.
    """
    day = F.datediff("batch_date", F.lit("1970-01-01").cast("date"))
    dated = files.where("batch_date IS NOT NULL AND received_at IS NOT NULL")
    rows = (
        dated.withColumns({"_day": day, "_upload_day": TX.utc_date(F.col("received_at"))})
        .withColumn("_length", F.explode(F.sequence(F.lit(0), F.lit(DATE_BITS - 1))))
        .withColumn("_shifted", F.expr("shiftright(_day, _length)"))
        .withColumns({"_counted": F.col("_shifted").bitwiseAND(F.lit(1)), "_block": F.col("_shifted").bitwiseOR(F.lit(1))})
    )
    # Files that ask sort before those uploaded at the same instant: only strictly earlier uploads count.
    counted = running_sum(rows, ["received_at", "_counted"], "_upload_day", ["_counted"], within=["feed", "_length", "_block"])
    asking = counted.where("_counted = 0").groupBy(*files.columns)
    return asking.agg(F.sum("_counted_before").alias("overtaken_by")).where("overtaken_by > 0")


def cross_file_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Rows each file re-sends from an earlier-received file of the same feed."""
    t = tables(spark, root)
    parts = []
    for feed in FEED_ORDER:
        cols = list(FEED_COLUMNS[feed])
        df = t.feed(feed)
        per = df.groupBy(*cols, "src_file").agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("r"))
        place = F.struct("r", "src_file")
        placed = per.withColumn("_first", F.min(place).over(Window.partitionBy(*cols)))
        counts = placed.groupBy("src_file").agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.sum(F.when(place > F.col("_first"), F.col("n")).otherwise(0)).cast("bigint").alias("resent"),
        )
        parts.append(counts.select(F.lit(feed).alias("feed"), "src_file", "rows", "resent"))
    return union_all(parts)


def enum_label_check(spark: SparkSession, root: str) -> DataFrame:
    """accessor_type values other than the enum's labels, per file, which refuse that file."""
    t = tables(spark, root)
    parts = [
        t.feed(feed)
        .where(~TX.is_label(F.col("accessor_type")))
        .groupBy("src_file", "accessor_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(feed).alias("feed"), "src_file", "accessor_type", "rows")
        for feed in ("annotation", "grant")
    ]
    return union_all(parts)


def _column_profile(df: DataFrame, feed: str, cols, measures: dict) -> DataFrame:
    """One row per column with each measure counted over the feed (one pass)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        for name, pred in measures.items():
            aggs.append(F.count_if(F.coalesce(pred(F.col(c)), F.lit(False))).alias(f"{c}__{name}"))
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{m}").alias(m) for m in measures]) for c in cols
    ]
    return one.select(F.col("_rows").alias("rows"), F.explode(F.array(*rows)).alias("_c")).select(
        F.lit(feed).alias("feed"), "_c.column_name", "rows", *[f"_c.{m}" for m in measures]
    )


def null_profile_per_column(spark: SparkSession, root: str) -> DataFrame:
    """NULL, empty and blank (spaces only) values per data column of each feed."""
    t = tables(spark, root)
    measures = {"nulls": lambda c: c.isNull(), "empties": lambda c: c == "", "blanks": TX.is_blank}
    return union_all([_column_profile(t.feed(f), f, FEED_COLUMNS[f], measures) for f in FEED_ORDER])


def whitespace_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Values per feed column with padding, control characters or non-ASCII spaces."""
    t = tables(spark, root)
    measures = {"padded": TX.is_padded, "control": TX.has_control, "unicode_space": TX.has_unicode_space}
    return union_all(
        [_column_profile(t.feed(f), f, FEED_COLUMNS[f], measures).drop("rows") for f in FEED_ORDER]
    )


def refused_file_impact(spark: SparkSession, root: str) -> DataFrame:
    """Files and rows each feed loses to whole-file refusal, and the rows that caused it."""
    t = tables(spark, root)
    parts = []
    for feed in ("annotation", "grant"):
        prepared = FEEDS[feed].prepare(t.feed(feed))
        files = landed_files(FEEDS[feed], prepared)
        bad = prepared.groupBy().agg(
            F.count_if(F.col("bad_accessor_type") | F.col("bad_permissions")).alias("bad_values")
        )
        summary = files.agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if("refused").alias("refused_files"),
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("refused"), F.col("rows"))), F.lit(0)).alias("refused_rows"),
        )
        parts.append(
            summary.crossJoin(bad).select(
                F.lit(feed).alias("feed"),
                *[F.col(c).cast("bigint").alias(c) for c in ("files", "refused_files", "rows", "refused_rows", "bad_values")],
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


#: Scripts that refuse a file for a value they can't type. The annotation seed takes any text.
REFUSING_SCRIPTS = (
    ("annotation", "accessor_type", ("load",)),
    ("grant", "accessor_type", ("seed", "load")),
    ("grant", "permissions", ("seed", "load")),
)


def refused_runs(spark: SparkSession, root: str) -> DataFrame:
    """Seed and load runs that refuse their file whole, with the column and the values to correct."""
    t = tables(spark, root)
    parts = []
    for feed, column, scripts in REFUSING_SCRIPTS:
        rows, value = t.feed(feed), F.col(column)
        typed = TX.is_label(value) if column == "accessor_type" else F.coalesce(TX.is_int32_text(value), F.lit(True))
        # Equal values are counted before a file's values meet in one row.
        values = rows.where(~typed).groupBy("src_file", column).agg(F.count(F.lit(1)).alias("n"))
        bad = values.groupBy("src_file").agg(F.sort_array(F.collect_list(column)).alias("bad_values"), F.sum("n").alias("bad_rows"))
        size = rows.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows_lost"))
        parts.append(
            bad.join(size, "src_file").select(
                F.lit(feed).alias("feed"), "src_file", F.explode(F.array(*map(F.lit, scripts))).alias("script"),
                F.lit(column).alias("reason"), "bad_values", "bad_rows", "rows_lost",
            )
        )
    return union_all(parts)


# Reference SQL (DuckDB dialect, tables as views under their names) for the tests.
ENUM_LABEL_CHECK_SQL = """
SELECT 'annotation' AS feed, src_file, accessor_type, COUNT(*) AS rows FROM annotation_feed
WHERE accessor_type IS NOT NULL AND accessor_type <> 'USER' GROUP BY ALL
UNION ALL
SELECT 'grant', src_file, accessor_type, COUNT(*) FROM grant_feed
WHERE accessor_type IS NOT NULL AND accessor_type <> 'USER' GROUP BY ALL
"""

BATCH_MANIFEST_SQL = """
WITH f AS (
  SELECT 'case' AS feed, src_file, MIN(received_at) AS received_at, COUNT(*) AS rows FROM case_feed GROUP BY ALL
  UNION ALL SELECT 'annotation', src_file, MIN(received_at), COUNT(*) FROM annotation_feed GROUP BY ALL
  UNION ALL SELECT 'grant', src_file, MIN(received_at), COUNT(*) FROM grant_feed GROUP BY ALL)
SELECT feed, src_file, CAST(strptime(regexp_extract(src_file, '-migration-([0-9]{6})-', 1), '%d%m%y') AS DATE) AS batch_date,
       received_at, rows,
       CAST(date_diff('day', CAST(strptime(regexp_extract(src_file, '-migration-([0-9]{6})-', 1), '%d%m%y') AS DATE),
                      CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS delay_days
FROM f
"""

LATE_BATCHES_SQL = """
WITH f AS (
  SELECT 'case' AS feed, src_file, MIN(received_at) AS received_at FROM case_feed GROUP BY ALL
  UNION ALL SELECT 'annotation', src_file, MIN(received_at) FROM annotation_feed GROUP BY ALL
  UNION ALL SELECT 'grant', src_file, MIN(received_at) FROM grant_feed GROUP BY ALL),
d AS (SELECT *, CAST(strptime(regexp_extract(src_file, '-migration-([0-9]{6})-', 1), '%d%m%y') AS DATE) AS batch_date FROM f)
SELECT a.feed, a.src_file, a.batch_date, a.received_at, COUNT(*) AS overtaken_by
FROM d a JOIN d b ON a.feed = b.feed AND b.batch_date > a.batch_date AND b.received_at < a.received_at
GROUP BY ALL
"""

CROSS_FILE_REPEATS_SQL = """
WITH c AS (SELECT *, MIN(received_at) OVER (PARTITION BY src_file) AS r FROM case_feed),
a AS (SELECT *, MIN(received_at) OVER (PARTITION BY src_file) AS r FROM annotation_feed),
g AS (SELECT *, MIN(received_at) OVER (PARTITION BY src_file) AS r FROM grant_feed)
SELECT 'case' AS feed, x.src_file, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM c y WHERE (y.r, y.src_file) < (x.r, x.src_file)
    AND y.case_data_id IS NOT DISTINCT FROM x.case_data_id AND y.case_type_id IS NOT DISTINCT FROM x.case_type_id
    AND y.user_id IS NOT DISTINCT FROM x.user_id AND y.case_role IS NOT DISTINCT FROM x.case_role)) AS resent
FROM c x GROUP BY ALL
UNION ALL
SELECT 'annotation', x.src_file, COUNT(*),
  COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM a y WHERE (y.r, y.src_file) < (x.r, x.src_file)
    AND y.document_id IS NOT DISTINCT FROM x.document_id AND y.accessor_type IS NOT DISTINCT FROM x.accessor_type
    AND y.user_id IS NOT DISTINCT FROM x.user_id AND y.annotation_id IS NOT DISTINCT FROM x.annotation_id
    AND y.permissions IS NOT DISTINCT FROM x.permissions AND y.resource_name IS NOT DISTINCT FROM x.resource_name))
FROM a x GROUP BY ALL
UNION ALL
SELECT 'grant', x.src_file, COUNT(*),
  COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM g y WHERE (y.r, y.src_file) < (x.r, x.src_file)
    AND y.resource_id IS NOT DISTINCT FROM x.resource_id AND y.accessor_type IS NOT DISTINCT FROM x.accessor_type
    AND y.accessor_id IS NOT DISTINCT FROM x.accessor_id AND y.attribute IS NOT DISTINCT FROM x.attribute
    AND y.permissions IS NOT DISTINCT FROM x.permissions AND y.service_name IS NOT DISTINCT FROM x.service_name
    AND y.resource_name IS NOT DISTINCT FROM x.resource_name AND y.resource_type IS NOT DISTINCT FROM x.resource_type
    AND y.relationship IS NOT DISTINCT FROM x.relationship))
FROM g x GROUP BY ALL
"""

REFERENCE_SQL = {
    "enum_label_check": ENUM_LABEL_CHECK_SQL,
    "batch_manifest": BATCH_MANIFEST_SQL,
    "late_batches": LATE_BATCHES_SQL,
    "cross_file_repeats": CROSS_FILE_REPEATS_SQL,
}


def _per_column_sql(measures: dict) -> str:
    """UNION ALL of one aggregate per feed column, each measure a FILTER over one predicate."""
    tables_ = {"case": "case_feed", "annotation": "annotation_feed", "grant": "grant_feed"}
    parts = []
    for feed, cols in FEED_COLUMNS.items():
        for c in cols:
            ms = ", ".join(f"COUNT(*) FILTER (WHERE {pred.format(c=c)}) AS {name}" for name, pred in measures.items())
            parts.append(f"SELECT '{feed}' AS feed, '{c}' AS column_name, COUNT(*) AS rows, {ms} FROM {tables_[feed]}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_PER_COLUMN_SQL = _per_column_sql(
    {"nulls": "{c} IS NULL", "empties": "{c} = ''", "blanks": "regexp_full_match({c}, ' +')"}
)

WHITESPACE_ANOMALIES_SQL = (
    "SELECT feed, column_name, padded, control, unicode_space FROM ("
    + _per_column_sql(
        {
            "padded": "starts_with({c}, ' ') OR ends_with({c}, ' ')",
            "control": "regexp_matches({c}, '[\\x00-\\x1f]')",
            "unicode_space": "regexp_matches({c}, '[\\x{{0085}}\\x{{00a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]')",
        }
    )
    + ")"
)

REFUSED_FILE_IMPACT_SQL = """
WITH a AS (SELECT src_file, COALESCE(accessor_type IS NOT NULL AND accessor_type <> 'USER', FALSE) AS bad FROM annotation_feed),
g AS (
  SELECT src_file, COALESCE((accessor_type IS NOT NULL AND accessor_type <> 'USER')
    OR (permissions IS NOT NULL AND (NOT regexp_full_match(permissions, '[ \\t\\n\\r\\f\\v]*[+-]?[0-9]+[ \\t\\n\\r\\f\\v]*')
        OR TRY_CAST(trim(permissions, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS HUGEINT)
           NOT BETWEEN -2147483648 AND 2147483647)), FALSE) AS bad
  FROM grant_feed),
f AS (
  SELECT 'annotation' AS feed, src_file, COUNT(*) AS n, bool_or(bad) AS refused, COUNT(*) FILTER (WHERE bad) AS nb FROM a GROUP BY ALL
  UNION ALL SELECT 'grant', src_file, COUNT(*), bool_or(bad), COUNT(*) FILTER (WHERE bad) FROM g GROUP BY ALL)
SELECT feed, COUNT(*) AS files, COUNT(*) FILTER (WHERE refused) AS refused_files, SUM(n) AS rows,
       COALESCE(SUM(n) FILTER (WHERE refused), 0) AS refused_rows, SUM(nb) AS bad_values
FROM f GROUP BY ALL
"""

REFUSED_RUNS_SQL = """
WITH b AS (
  SELECT 'annotation' AS feed, src_file, 'accessor_type' AS reason, accessor_type AS v FROM annotation_feed WHERE accessor_type <> 'USER'
  UNION ALL SELECT 'grant', src_file, 'accessor_type', accessor_type FROM grant_feed WHERE accessor_type <> 'USER'
  UNION ALL SELECT 'grant', src_file, 'permissions', permissions FROM grant_feed
  WHERE NOT regexp_full_match(permissions, '[ \\t\\n\\r\\f\\v]*[+-]?[0-9]+[ \\t\\n\\r\\f\\v]*')
    OR TRY_CAST(trim(permissions, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS HUGEINT)
       NOT BETWEEN -2147483648 AND 2147483647),
n AS (
  SELECT 'annotation' AS feed, src_file, COUNT(*) AS rows_lost FROM annotation_feed GROUP BY ALL
  UNION ALL SELECT 'grant', src_file, COUNT(*) FROM grant_feed GROUP BY ALL),
s(feed, script) AS (VALUES ('annotation', 'load'), ('grant', 'seed'), ('grant', 'load'))
SELECT feed, src_file, script, reason, list_sort(list(DISTINCT v)) AS bad_values, COUNT(*) AS bad_rows, rows_lost
FROM b JOIN n USING (feed, src_file) JOIN s USING (feed) GROUP BY feed, src_file, script, reason, rows_lost
"""

REFERENCE_SQL.update(
    {
        "refused_runs": REFUSED_RUNS_SQL,
        "null_profile_per_column": NULL_PROFILE_PER_COLUMN_SQL,
        "whitespace_anomalies": WHITESPACE_ANOMALIES_SQL,
        "refused_file_impact": REFUSED_FILE_IMPACT_SQL,
    }
)
