"""Access-review summaries and integrity checks over the grant store and the lookups.

All are single aggregations: Spark combines each group map-side before the shuffle,
so an accessor holding a large share of the store costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.functions import text as TX
from bulkload.operators import constraints as C
from bulkload.plans.classify import union_all
from bulkload.session import bounded_broadcast
from bulkload.sources.tables import tables

# Permission bits the store's masks combine (CREATE, READ, UPDATE, DELETE).
PERMISSION_BIT_COLUMNS = (("create_grants", 1), ("read_grants", 2), ("update_grants", 4), ("delete_grants", 8))
FULL_MASK = 15


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored grants repeating the eight-column unique key; keys holding NULL never conflict."""
    return C.unique_violations(tables(spark, root).grants)


def resource_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Stored resource triples that no registered resource carries."""
    t = tables(spark, root)
    return C.resource_orphans(t.grants, t.resources)


def role_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Stored relationships naming no registered role."""
    t = tables(spark, root)
    return C.role_orphans(t.grants, t.roles)


def accessor_grant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per accessor: stored grants, distinct resources and services, and full-permission grants."""
    g = tables(spark, root).grants
    return g.groupBy("accessor_type", "accessor_id").agg(
        F.count(F.lit(1)).alias("grants"),
        F.countDistinct("resource_id").alias("resources"),
        F.countDistinct("service_name").alias("services"),
        F.count_if(F.col("permissions") == FULL_MASK).alias("full_grants"),
    )


def resource_accessor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per resource: distinct accessors, stored grants and distinct roles reaching it."""
    g = tables(spark, root).grants
    return g.groupBy("resource_type", "resource_id").agg(
        F.countDistinct("accessor_id").alias("accessors"),
        F.count(F.lit(1)).alias("grants"),
        F.countDistinct("relationship").alias("roles"),
    )


def grants_by_service_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per service and resource type: grants, accessors, resources and grants without a role."""
    g = tables(spark, root).grants
    return g.groupBy("service_name", "resource_type").agg(
        F.count(F.lit(1)).alias("grants"),
        F.countDistinct("accessor_id").alias("accessors"),
        F.countDistinct("resource_id").alias("resources"),
        F.count_if(F.col("relationship").isNull()).alias("no_role"),
    )


def permission_bits_by_resource(spark: SparkSession, root: str) -> DataFrame:
    """Per resource kind: grants by permission bit, and masks outside 0..15."""
    g = tables(spark, root).grants
    p = F.col("permissions")
    in_range = p.between(0, FULL_MASK)
    return g.groupBy(*S.RESOURCE_KEY).agg(
        F.count(F.lit(1)).alias("grants"),
        *[F.count_if(in_range & ((p.bitwiseAND(bit)) != 0)).alias(name) for name, bit in PERMISSION_BIT_COLUMNS],
        F.count_if(~F.coalesce(in_range, F.lit(False))).alias("out_of_range"),
    )


def multi_service_resource_names(spark: SparkSession, root: str) -> DataFrame:
    """Resource names registered under several triples, with the case rows that name them."""
    t = tables(spark, root)
    names = t.resources.dropDuplicates().groupBy("resource_name").agg(
        F.count(F.lit(1)).alias("triples"), F.array_sort(F.collect_set("service_name")).alias("services")
    ).where(F.col("triples") >= 2)
    names = bounded_broadcast(names)
    rows = t.case_feed.join(names.select(F.col("resource_name").alias("case_type_id")), "case_type_id", "left_semi")
    counts = rows.groupBy(F.col("case_type_id").alias("resource_name")).agg(F.count(F.lit(1)).alias("case_rows"))
    return names.join(counts, "resource_name", "left").select(
        "resource_name", "triples", "services", F.coalesce("case_rows", F.lit(0)).cast("bigint").alias("case_rows")
    )


def near_match(values: DataFrame, value_col: str, registered: DataFrame, name_col: str) -> DataFrame:
    """Add ``near_match``: the smallest registered name equal to the value after folding."""
    reg = registered.select(F.col(name_col).alias("_reg")).where("_reg IS NOT NULL").distinct()
    folded = reg.groupBy(TX.fold(F.col("_reg")).alias("_fold")).agg(F.min("_reg").alias("near_match"))
    out = values.join(bounded_broadcast(folded), TX.fold(F.col(value_col)) == F.col("_fold"), "left")
    return out.drop("_fold")


def _unknown_values(df: DataFrame, col: F.Column, feed: str, registered: DataFrame, name_col: str, out_col: str) -> DataFrame:
    known = registered.select(F.col(name_col).alias("_known")).where("_known IS NOT NULL").distinct()
    vals = df.select(col.alias(out_col), "src_file").where(F.col(out_col).isNotNull())
    vals = vals.join(bounded_broadcast(known), F.col(out_col) == F.col("_known"), "left_anti")
    agg = vals.groupBy(out_col).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("src_file").alias("files"))
    return near_match(agg, out_col, registered, name_col).select(F.lit(feed).alias("feed"), out_col, "rows", "files", "near_match")


def unknown_resource_names(spark: SparkSession, root: str) -> DataFrame:
    """Resource names in case and annotation feeds that no resource carries, with a likely intended name."""
    t = tables(spark, root)
    return union_all(
        [
            _unknown_values(t.case_feed, F.col("case_type_id"), "case", t.resources, "resource_name", "name"),
            _unknown_values(t.annotation_feed, F.col("resource_name"), "annotation", t.resources, "resource_name", "name"),
        ]
    )


def unknown_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role values in case and (trimmed) grant feeds that no role carries, with a likely intended role."""
    t = tables(spark, root)
    return union_all(
        [
            _unknown_values(t.case_feed, F.col("case_role"), "case", t.roles, "role_name", "role"),
            _unknown_values(t.grant_feed, TX.trim_spaces(F.col("relationship")), "grant", t.roles, "role_name", "role"),
        ]
    )


def share_at_most(part: F.Column, whole: F.Column, z: float = 1.96) -> F.Column:
    """Upper end of the Wilson interval for the share ``part / whole``: the smaller the group, the higher."""
    share, spread = part / whole, z * z / whole
    return (share + spread / 2 + F.sqrt(spread * (share * (1 - share) + spread / 4))) / (1 + spread)


def unusual_permission_grants(spark: SparkSession, root: str, max_share: float = 0.01) -> DataFrame:
    """Stored grants whose mask is rare for their role and resource kind, for access review.

    Peers are the grants with the same relationship (NULL forming one group), service
    and resource type. A grant is flagged when its mask covers at most ``max_share``
    of its peers even at the upper end of the share's confidence interval, so masks are
    not flagged by chance in small groups. ``mask_share`` and ``peers`` say how unusual it is.
    """
    g = tables(spark, root).grants
    peers = ["relationship", "service_name", "resource_type"]
    keys = [*peers, "permissions"]
    per_mask = g.groupBy(*keys).agg(F.count(F.lit(1)).alias("mask_grants"))
    per_group = g.groupBy(*peers).agg(F.count(F.lit(1)).alias("peers")).select(
        *[F.col(c).alias(f"_g_{c}") for c in peers], "peers"
    )
    shares = per_mask.join(per_group, [per_mask[c].eqNullSafe(per_group[f"_g_{c}"]) for c in peers])
    rare = shares.where(share_at_most(F.col("mask_grants"), F.col("peers")) <= max_share).select(
        *[F.col(c).alias(f"_r_{c}") for c in keys],
        (F.col("mask_grants") / F.col("peers")).alias("mask_share"),
        "peers",
    )
    cond = [g[c].eqNullSafe(rare[f"_r_{c}"]) for c in keys]
    return g.join(rare, cond).select(*S.GRANT_COLUMNS, "mask_share", "peers")


# Reference SQL (DuckDB dialect, tables as views under their names), written
# independently of the DataFrame code above and used by the tests to check it.
UNIQUE_KEY_VIOLATIONS_SQL = """
SELECT resource_id, accessor_id, accessor_type, attribute, resource_type, service_name,
       resource_name, relationship, COUNT(*) AS rows, COUNT(DISTINCT permissions) AS masks
FROM access_grants
WHERE resource_id IS NOT NULL AND accessor_id IS NOT NULL AND accessor_type IS NOT NULL
  AND attribute IS NOT NULL AND resource_type IS NOT NULL AND service_name IS NOT NULL
  AND resource_name IS NOT NULL AND relationship IS NOT NULL
GROUP BY ALL HAVING COUNT(*) >= 2
"""

RESOURCE_ORPHANS_SQL = """
SELECT service_name, resource_type, resource_name, COUNT(*) AS grants
FROM access_grants g
WHERE service_name IS NOT NULL AND resource_type IS NOT NULL AND resource_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM resource_defs r WHERE r.service_name = g.service_name
                  AND r.resource_type = g.resource_type AND r.resource_name = g.resource_name)
GROUP BY ALL
"""

ROLE_ORPHANS_SQL = """
SELECT relationship, COUNT(*) AS grants
FROM access_grants
WHERE relationship IS NOT NULL AND relationship NOT IN (SELECT role_name FROM role_defs)
GROUP BY ALL
"""

ACCESSOR_GRANT_COUNTS_SQL = """
SELECT accessor_type, accessor_id, COUNT(*) AS grants, COUNT(DISTINCT resource_id) AS resources,
       COUNT(DISTINCT service_name) AS services, COUNT(*) FILTER (WHERE permissions = 15) AS full_grants
FROM access_grants GROUP BY ALL
"""

RESOURCE_ACCESSOR_COUNTS_SQL = """
SELECT resource_type, resource_id, COUNT(DISTINCT accessor_id) AS accessors, COUNT(*) AS grants,
       COUNT(DISTINCT relationship) AS roles
FROM access_grants GROUP BY ALL
"""

GRANTS_BY_SERVICE_SUMMARY_SQL = """
SELECT service_name, resource_type, COUNT(*) AS grants, COUNT(DISTINCT accessor_id) AS accessors,
       COUNT(DISTINCT resource_id) AS resources, COUNT(*) FILTER (WHERE relationship IS NULL) AS no_role
FROM access_grants GROUP BY ALL
"""

PERMISSION_BITS_BY_RESOURCE_SQL = """
SELECT service_name, resource_type, resource_name, COUNT(*) AS grants,
       COUNT(*) FILTER (WHERE permissions BETWEEN 0 AND 15 AND permissions & 1 <> 0) AS create_grants,
       COUNT(*) FILTER (WHERE permissions BETWEEN 0 AND 15 AND permissions & 2 <> 0) AS read_grants,
       COUNT(*) FILTER (WHERE permissions BETWEEN 0 AND 15 AND permissions & 4 <> 0) AS update_grants,
       COUNT(*) FILTER (WHERE permissions BETWEEN 0 AND 15 AND permissions & 8 <> 0) AS delete_grants,
       COUNT(*) FILTER (WHERE permissions IS NULL OR permissions NOT BETWEEN 0 AND 15) AS out_of_range
FROM access_grants GROUP BY ALL
"""

REFERENCE_SQL = {
    "unique_key_violations": UNIQUE_KEY_VIOLATIONS_SQL,
    "resource_orphans": RESOURCE_ORPHANS_SQL,
    "role_orphans": ROLE_ORPHANS_SQL,
    "accessor_grant_counts": ACCESSOR_GRANT_COUNTS_SQL,
    "resource_accessor_counts": RESOURCE_ACCESSOR_COUNTS_SQL,
    "grants_by_service_summary": GRANTS_BY_SERVICE_SUMMARY_SQL,
    "permission_bits_by_resource": PERMISSION_BITS_BY_RESOURCE_SQL,
}

MULTI_SERVICE_RESOURCE_NAMES_SQL = """
WITH m AS (
  SELECT resource_name, COUNT(*) AS triples, list_sort(list(DISTINCT service_name)) AS services
  FROM resource_defs GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT m.resource_name, m.triples, m.services, COUNT(c.case_type_id) AS case_rows
FROM m LEFT JOIN case_feed c ON c.case_type_id = m.resource_name GROUP BY ALL
"""

REFERENCE_SQL["multi_service_resource_names"] = MULTI_SERVICE_RESOURCE_NAMES_SQL
