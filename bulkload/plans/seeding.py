"""Seed jobs: register the services, resources and roles that batch files name.

Candidates come from every row of a file, valid or not. Runs go in upload order and
each sees the lookups earlier runs left. Because a lookup row, once stored, never
goes away and candidates compare as whole rows, a candidate is inserted by the first
run proposing it unless the starting lookup holds it, which is one aggregation.

Role inserts of a run fail whole when a proposed role reuses a stored role name with
other attributes. All role candidates of one feed share their attributes, so within
a feed such a conflict can only come from the starting lookup: whether a run is
blocked is known per run up front, and the first-run rule applies to unblocked runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.functions import text as TX
from bulkload.operators.ordering import number_in_order
from bulkload.operators.seed import detail, drop_null_names, role_conflicts, unstored
from bulkload.plans.classify import landed_files, loadable, union_all
from bulkload.plans.feeds import FEEDS
from bulkload.session import bounded_broadcast, cut_lineage, new_run_dir
from bulkload.sources.sinks import append_rows, write_table
from bulkload.sources.tables import Tables, tables

# Attributes the seed scripts give new roles and texts they give new services.
CASE_ROLE_ATTRIBUTES = ("RESOURCE", "PUBLIC", "ROLE_BASED")
GRANT_ROLE_ATTRIBUTES = ("IDAM", "PUBLIC", "EXPLICIT")
CASE_SERVICE_SUFFIX = " sample description"
ANNOTATION_SERVICE = ("Annotations", "Service for annotations")
ANNOTATION_RESOURCE_TYPE = "ANNOTATION"
CASE_RESOURCE_TYPE = "CASE"

FEED_ORDER = ("case", "annotation", "grant")


def seed_rows(t: Tables, feed: str, raw: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows the seed script reads, file table). Grant rows are trimmed and refused files left out.

    The annotation seed reads accessor_type as free text, so no annotation file is refused.
    """
    spec = FEEDS[feed]
    raw = t.feed(feed) if raw is None else raw
    if feed == "grant":
        prepared = spec.prepare(raw)
        files = landed_files(spec, prepared)
        return loadable(prepared, cut_lineage(files)), files
    prepared = FEEDS["case"].prepare(raw) if feed == "case" else _free_text(raw)
    return prepared, landed_files(spec, prepared)


def _free_text(raw: DataFrame) -> DataFrame:
    return raw.withColumns({"bad_accessor_type": F.lit(False), "bad_permissions": F.lit(False)})


def candidates(feed: str, rows: DataFrame, files: DataFrame | None = None) -> dict:
    """Candidate lookup rows per src_file (distinct), NULL names dropped."""
    if feed == "case":
        c = F.col("case_type_id")
        out = {
            "services": rows.select("src_file", c.alias("service_name"), TX.describe_service(c, CASE_SERVICE_SUFFIX).alias("service_description")),
            "resources": rows.select("src_file", c.alias("service_name"), F.lit(CASE_RESOURCE_TYPE).alias("resource_type"), c.alias("resource_name")),
            "roles": rows.select("src_file", F.col("case_role").alias("role_name"), *[F.lit(v).alias(k) for k, v in zip(S.ROLE_COLUMNS[1:], CASE_ROLE_ATTRIBUTES)]),
        }
    elif feed == "annotation":
        # Every run proposes the annotation service, even when its rows name nothing.
        file_list = files if files is not None else rows.select("src_file").distinct()
        out = {
            "services": file_list.select("src_file", F.lit(ANNOTATION_SERVICE[0]).alias("service_name"), F.lit(ANNOTATION_SERVICE[1]).alias("service_description")),
            "resources": rows.select("src_file", F.lit(ANNOTATION_SERVICE[0]).alias("service_name"), F.lit(ANNOTATION_RESOURCE_TYPE).alias("resource_type"), "resource_name"),
        }
    else:
        out = {
            "services": rows.select("src_file", "service_name", F.lit(ANNOTATION_SERVICE[1]).alias("service_description")),
            "resources": rows.select("src_file", *S.RESOURCE_COLUMNS),
            "roles": rows.select("src_file", F.col("relationship").alias("role_name"), *[F.lit(v).alias(k) for k, v in zip(S.ROLE_COLUMNS[1:], GRANT_ROLE_ATTRIBUTES)]),
        }
    return {k: drop_null_names(v, k).distinct() for k, v in out.items()}


def _lookups(t: Tables) -> dict:
    return {"services": t.services, "resources": t.resources, "roles": t.roles}


class SeedRuns:
    """The seed runs of one feed in upload order against starting lookups ``lookups``."""

    def __init__(self, t: Tables, feed: str, lookups: dict | None = None, raw: DataFrame | None = None):
        self.feed = feed
        self.lookups = lookups or _lookups(t)
        rows, files = seed_rows(t, feed, raw)
        self.all_files = cut_lineage(files)
        files = self.all_files.where(~F.col("refused")).withColumn("day", TX.utc_date(F.col("received_at")))
        self.files = cut_lineage(number_in_order(files, ["received_at", "src_file"], "day"))
        self.cands = {k: cut_lineage(v) for k, v in candidates(feed, rows, self.files.select("src_file")).items()}
        runs = bounded_broadcast(self.files.select("src_file", "run_no"), 1_000_000)
        self.new = {
            k: unstored(v, self.lookups[k], k, by=["src_file"]).join(runs, "src_file") for k, v in self.cands.items()
        }

    def blocked_runs(self) -> DataFrame:
        """Runs whose role insert fails: a proposed role reuses a stored name."""
        if "roles" not in self.new:
            return self.files.select("src_file").limit(0)
        return role_conflicts(self.new["roles"], self.lookups["roles"], by=["src_file"]).select("src_file").distinct()

    def inserted(self) -> dict:
        """Rows each lookup gains, with the src_file and run_no of the run inserting them."""
        out = {}
        for k, new in self.new.items():
            if k == "roles":
                new = new.join(bounded_broadcast(self.blocked_runs(), 1_000_000), "src_file", "left_anti")
            cols = list(S.SERVICE_COLUMNS if k == "services" else S.RESOURCE_COLUMNS if k == "resources" else S.ROLE_COLUMNS)
            first = new.groupBy(*cols).agg(F.min(F.struct("run_no", "src_file")).alias("_f"))
            out[k] = first.select(F.col("_f.src_file").alias("src_file"), F.col("_f.run_no").alias("run_no"), *cols)
        return out

    def inserted_rows(self) -> DataFrame:
        """One row per inserted lookup row: src_file, lookup, name, detail."""
        from bulkload.operators.seed import LOOKUP_NAME

        parts = [
            df.select("src_file", F.lit(k).alias("lookup"), F.col(LOOKUP_NAME[k]).alias("name"), detail(k).alias("detail"))
            for k, df in self.inserted().items()
        ]
        return union_all(parts)

    def lookups_after(self) -> dict:
        """The lookups as the last run leaves them."""
        ins = self.inserted()
        out = dict(self.lookups)
        for k, df in ins.items():
            out[k] = self.lookups[k].unionByName(df.drop("src_file", "run_no"))
        return out

    def write(self, out: str) -> dict:
        """Write the grown lookups, the inserted rows, per-run counts and conflicts under ``out``."""
        loc = {}
        inserted = self.inserted_rows()
        write_table(inserted, f"{out}/inserted")
        for k, df in self.inserted().items():
            loc[k] = f"{out}/{k}"
            write_table(self.lookups[k], loc[k])
            append_rows(df.drop("src_file", "run_no"), loc[k])
        # Refused files are reported with their reason and have no run number.
        numbered = self.all_files.select("src_file", "refused", "reason").join(
            self.files.select("src_file", "run_no"), "src_file", "left"
        )
        counts = numbered.join(
            inserted.groupBy("src_file").pivot("lookup", ["services", "resources", "roles"]).count(), "src_file", "left"
        ).fillna(0, ["services", "resources", "roles"])
        write_table(counts, f"{out}/report")
        if "roles" in self.new:
            write_table(role_conflicts(self.new["roles"], self.lookups["roles"], by=["src_file"]), f"{out}/role_conflicts")
        loc["inserted"] = f"{out}/inserted"
        return loc


def run_seed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    runs = SeedRuns(tables(spark, root), feed)
    loc = runs.write(new_run_dir(spark, f"seed-{feed}"))
    return spark.read.parquet(loc["inserted"])


def seed_case_feed(spark: SparkSession, root: str) -> DataFrame:
    """Register services, resources and roles named by case files, file by file in upload order."""
    return run_seed(spark, root, "case")


def seed_annotation_feed(spark: SparkSession, root: str) -> DataFrame:
    """Register the annotation service and resource names used by annotation files."""
    return run_seed(spark, root, "annotation")


def seed_grant_feed(spark: SparkSession, root: str) -> DataFrame:
    """Register services, resource triples and roles named by trimmed grant files."""
    return run_seed(spark, root, "grant")


def seed_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file, the rows its seed would insert into each lookup as given."""
    t = tables(spark, root)
    parts = []
    for feed in FEED_ORDER:
        rows, files = seed_rows(t, feed)
        live = files.where(~F.col("refused")).select("src_file")
        cands = candidates(feed, rows, live)
        lk = _lookups(t)
        counts = {k: unstored(v, lk[k], k, by=["src_file"]) for k, v in cands.items()}
        agg = files.select("feed", "src_file", "refused")
        for k in ("services", "resources", "roles"):
            if k in counts:
                c = counts[k].groupBy("src_file").agg(F.count(F.lit(1)).alias(k))
                agg = agg.join(c, "src_file", "left")
            else:
                agg = agg.withColumn(k, F.lit(0))
        if "roles" in counts:
            blocked = role_conflicts(counts["roles"], lk["roles"], by=["src_file"]).select("src_file").distinct()
            agg = agg.join(blocked.withColumn("_blocked", F.lit(True)), "src_file", "left")
            agg = agg.withColumn("roles", F.when(F.col("_blocked"), F.lit(0)).otherwise(F.col("roles"))).drop("_blocked")
        parts.append(agg.fillna(0, ["services", "resources", "roles"]).select(
            "feed", "src_file", "refused", *[F.col(k).cast("bigint").alias(k) for k in ("services", "resources", "roles")]
        ))
    return union_all(parts)


def _all_candidates(t: Tables, feed: str) -> dict:
    rows, files = seed_rows(t, feed)
    return candidates(feed, rows, files.where(~F.col("refused")).select("src_file"))


def new_service_rows(spark: SparkSession, root: str) -> DataFrame:
    """Service rows each feed would register, compared as whole rows with the stored services."""
    t = tables(spark, root)
    return union_all(
        [
            unstored(_all_candidates(t, f)["services"].drop("src_file").distinct(), t.services, "services").select(
                F.lit(f).alias("feed"), *S.SERVICE_COLUMNS
            )
            for f in FEED_ORDER
        ]
    )


def new_resource_rows(spark: SparkSession, root: str) -> DataFrame:
    """Resource triples each feed would register that the resource lookup lacks."""
    t = tables(spark, root)
    return union_all(
        [
            unstored(_all_candidates(t, f)["resources"].drop("src_file").distinct(), t.resources, "resources").select(
                F.lit(f).alias("feed"), *S.RESOURCE_COLUMNS
            )
            for f in FEED_ORDER
        ]
    )


def new_role_rows(spark: SparkSession, root: str) -> DataFrame:
    """Role rows the case and grant feeds would propose, with whether a stored role has the name."""
    t = tables(spark, root)
    parts = []
    for f in ("case", "grant"):
        new = unstored(_all_candidates(t, f)["roles"].drop("src_file").distinct(), t.roles, "roles")
        names = t.roles.select(F.col("role_name").alias("_n")).where("_n IS NOT NULL").distinct().withColumn("conflict", F.lit(True))
        j = new.join(bounded_broadcast(names), new["role_name"] == F.col("_n"), "left")
        parts.append(j.select(F.lit(f).alias("feed"), *S.ROLE_COLUMNS, F.coalesce("conflict", F.lit(False)).alias("conflict")))
    return union_all(parts)


def role_seed_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Files whose role seeding fails whole because a proposed role reuses a stored name."""
    t = tables(spark, root)
    parts = []
    for f in ("case", "grant"):
        new = unstored(_all_candidates(t, f)["roles"], t.roles, "roles", by=["src_file"])
        parts.append(role_conflicts(new, t.roles, by=["src_file"]).select(F.lit(f).alias("feed"), "src_file", "role_name", "stored_type", "proposed_type"))
    return union_all(parts)


def rerun_completed_seed(spark: SparkSession, root: str) -> DataFrame:
    """Seed all feeds twice in order; the second pass must insert nothing."""
    t = tables(spark, root)
    out = new_run_dir(spark, "reseed")
    lookups = _lookups(t)
    for i, f in enumerate(FEED_ORDER):
        loc = SeedRuns(t, f, lookups).write(f"{out}/first/{i}-{f}")
        lookups = {k: spark.read.parquet(loc[k]) if k in loc else v for k, v in lookups.items()}
    parts = []
    for f in FEED_ORDER:
        runs = SeedRuns(t, f, lookups)
        ins = runs.inserted_rows()
        counts = runs.all_files.select("src_file").join(
            ins.groupBy("src_file").pivot("lookup", ["services", "resources", "roles"]).count(), "src_file", "left"
        ).fillna(0, ["services", "resources", "roles"])
        parts.append(counts.select(F.lit(f).alias("feed"), "src_file", *[F.col(k).cast("bigint").alias(k) for k in ("services", "resources", "roles")]))
        lookups = runs.lookups_after()
    return union_all(parts)


# Reference SQL (DuckDB dialect, tables as views under their names) for the tests.
_LIVE_GRANT_ROWS_SQL = """
SELECT src_file, trim(service_name, ' ') AS service_name, trim(resource_type, ' ') AS resource_type,
       trim(resource_name, ' ') AS resource_name, trim(relationship, ' ') AS relationship
FROM grant_feed WHERE src_file NOT IN (
  SELECT DISTINCT src_file FROM grant_feed
  WHERE (accessor_type IS NOT NULL AND accessor_type <> 'USER')
     OR (permissions IS NOT NULL AND (NOT regexp_full_match(permissions, '[ \\t\\n\\r\\f\\v]*[+-]?[0-9]+[ \\t\\n\\r\\f\\v]*')
         OR TRY_CAST(trim(permissions, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS HUGEINT)
            NOT BETWEEN -2147483648 AND 2147483647)))
"""

NEW_SERVICE_ROWS_SQL = f"""
(SELECT DISTINCT 'case' AS feed, case_type_id AS service_name, case_type_id || ' sample description' AS service_description
 FROM case_feed WHERE case_type_id IS NOT NULL
 EXCEPT SELECT 'case', service_name, service_description FROM service_defs)
UNION ALL
(SELECT 'annotation', 'Annotations', 'Service for annotations' FROM (SELECT 1 FROM annotation_feed LIMIT 1)
 EXCEPT SELECT 'annotation', service_name, service_description FROM service_defs)
UNION ALL
(SELECT DISTINCT 'grant', service_name, 'Service for annotations' FROM ({_LIVE_GRANT_ROWS_SQL}) WHERE service_name IS NOT NULL
 EXCEPT SELECT 'grant', service_name, service_description FROM service_defs)
"""

NEW_RESOURCE_ROWS_SQL = f"""
(SELECT DISTINCT 'case' AS feed, case_type_id AS service_name, 'CASE' AS resource_type, case_type_id AS resource_name
 FROM case_feed WHERE case_type_id IS NOT NULL
 EXCEPT SELECT 'case', service_name, resource_type, resource_name FROM resource_defs)
UNION ALL
(SELECT DISTINCT 'annotation', 'Annotations', 'ANNOTATION', resource_name FROM annotation_feed WHERE resource_name IS NOT NULL
 EXCEPT SELECT 'annotation', service_name, resource_type, resource_name FROM resource_defs)
UNION ALL
(SELECT DISTINCT 'grant', service_name, resource_type, resource_name FROM ({_LIVE_GRANT_ROWS_SQL})
 WHERE service_name IS NOT NULL AND resource_type IS NOT NULL AND resource_name IS NOT NULL
 EXCEPT SELECT 'grant', service_name, resource_type, resource_name FROM resource_defs)
"""

NEW_ROLE_ROWS_SQL = f"""
WITH n AS (
  (SELECT DISTINCT 'case' AS feed, case_role AS role_name, 'RESOURCE' AS role_type, 'PUBLIC' AS security_classification,
          'ROLE_BASED' AS access_type FROM case_feed WHERE case_role IS NOT NULL
   EXCEPT SELECT 'case', role_name, role_type, security_classification, access_type FROM role_defs)
  UNION ALL
  (SELECT DISTINCT 'grant', relationship, 'IDAM', 'PUBLIC', 'EXPLICIT' FROM ({_LIVE_GRANT_ROWS_SQL}) WHERE relationship IS NOT NULL
   EXCEPT SELECT 'grant', role_name, role_type, security_classification, access_type FROM role_defs))
SELECT n.*, n.role_name IN (SELECT role_name FROM role_defs WHERE role_name IS NOT NULL) AS conflict FROM n
"""

ROLE_SEED_CONFLICTS_SQL = f"""
WITH c AS (
  SELECT DISTINCT 'case' AS feed, src_file, case_role AS role_name, 'RESOURCE' AS role_type, 'PUBLIC' AS sc, 'ROLE_BASED' AS at
  FROM case_feed WHERE case_role IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'grant', src_file, relationship, 'IDAM', 'PUBLIC', 'EXPLICIT' FROM ({_LIVE_GRANT_ROWS_SQL}) WHERE relationship IS NOT NULL)
SELECT c.feed, c.src_file, c.role_name, r.role_type AS stored_type, c.role_type AS proposed_type
FROM c JOIN role_defs r ON r.role_name = c.role_name
WHERE NOT EXISTS (SELECT 1 FROM role_defs s WHERE s.role_name = c.role_name AND s.role_type IS NOT DISTINCT FROM c.role_type
                  AND s.security_classification IS NOT DISTINCT FROM c.sc AND s.access_type IS NOT DISTINCT FROM c.at)
"""

REFERENCE_SQL = {
    "new_service_rows": NEW_SERVICE_ROWS_SQL,
    "new_resource_rows": NEW_RESOURCE_ROWS_SQL,
    "new_role_rows": NEW_ROLE_ROWS_SQL,
    "role_seed_conflicts": ROLE_SEED_CONFLICTS_SQL,
}
