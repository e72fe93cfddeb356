"""The store's constraints as queries that return the offending rows.

Unique key: every grant column but permissions; a key holding a NULL never
conflicts. Foreign keys: the resource triple (exempt when a part is NULL) and the
relationship (NULL is valid).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.functions.predicates import all_present
from bulkload.operators.lookups import lookup_keys
from bulkload.session import bounded_broadcast


def unique_violations(grants: DataFrame, keys=S.UNIQUE_KEY) -> DataFrame:
    """Keys held by two or more rows, with ``rows`` and ``masks`` (distinct permissions)."""
    g = grants.where(all_present(keys)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("permissions").alias("masks")
    )
    return g.where(F.col("rows") >= 2)


def orphan_flags(grants: DataFrame, resources: DataFrame, roles: DataFrame) -> DataFrame:
    """Add ``resource_orphan`` and ``role_orphan`` to every grant row."""
    triples = lookup_keys(resources, S.RESOURCE_KEY).side([f"_r_{c}" for c in S.RESOURCE_KEY]).withColumn(
        "_res", F.lit(True)
    )
    names = lookup_keys(roles, ["role_name"]).side(["_role_name"]).withColumn("_rol", F.lit(True))
    cond = [grants[c] == triples[f"_r_{c}"] for c in S.RESOURCE_KEY]
    out = grants.join(triples, cond, "left").join(names, grants["relationship"] == names["_role_name"], "left")
    return out.select(
        *grants.columns,
        (all_present(S.RESOURCE_KEY) & F.col("_res").isNull()).alias("resource_orphan"),
        (F.col("relationship").isNotNull() & F.col("_rol").isNull()).alias("role_orphan"),
    )


def resource_orphans(grants: DataFrame, resources: DataFrame) -> DataFrame:
    """Triples of stored grants that no registered resource carries, with their row counts."""
    cond_cols = list(S.RESOURCE_KEY)
    known = resources.select(*cond_cols).distinct()
    g = grants.where(all_present(cond_cols)).groupBy(*cond_cols).agg(F.count(F.lit(1)).alias("grants"))
    return g.join(bounded_broadcast(known), cond_cols, "left_anti")


def role_orphans(grants: DataFrame, roles: DataFrame) -> DataFrame:
    """Relationship values naming no registered role, with their row counts."""
    known = roles.select(F.col("role_name").alias("relationship")).where("relationship IS NOT NULL").distinct()
    g = grants.where(F.col("relationship").isNotNull()).groupBy("relationship").agg(
        F.count(F.lit(1)).alias("grants")
    )
    return g.join(bounded_broadcast(known), "relationship", "left_anti")


def violation_counts(grants: DataFrame, resources: DataFrame, roles: DataFrame) -> DataFrame:
    """One row: duplicated_keys, resource_orphans and role_orphans of a grant table."""
    dup = unique_violations(grants).agg(F.count(F.lit(1)).alias("duplicated_keys"))
    orph = orphan_flags(grants, resources, roles).agg(
        F.coalesce(F.sum(F.col("resource_orphan").cast("bigint")), F.lit(0)).alias("resource_orphans"),
        F.coalesce(F.sum(F.col("role_orphan").cast("bigint")), F.lit(0)).alias("role_orphans"),
    )
    return dup.crossJoin(orph)


class ConstraintViolation(Exception):
    """Raised by a checked append when the batch would break a constraint."""


def checked_append(
    new: DataFrame,
    target: DataFrame,
    resources: DataFrame,
    roles: DataFrame,
    location: str,
    on_violation: str = "fail",
) -> DataFrame:
    """Check the constraints on ``target`` plus ``new`` once, then append ``new``.

    ``on_violation="fail"`` appends nothing and raises when a violation exists;
    ``"report"`` appends anyway. Returns the one-row violation counts.
    """
    counts = violation_counts(target.unionByName(new), resources, roles).collect()[0]
    if on_violation == "fail" and any(counts[c] for c in ("duplicated_keys", "resource_orphans", "role_orphans")):
        raise ConstraintViolation(str(counts.asDict()))
    new.write.mode("append").parquet(location)
    return new.sparkSession.createDataFrame([counts])
