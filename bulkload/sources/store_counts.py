"""Counts kept beside a grant store, so that its constraints are checked without reading it.

Next to the store at ``location`` lies ``<location>.counts`` with three tables, which grow
with every append: ``keys`` (rows of each unique key, dealt out by a hash of the key),
``kinds`` (rows of each resource triple and role) and ``totals`` (rows and duplicated keys
that the append added). Orphans follow from ``kinds`` and the lookups as they are now.

``totals`` is written last. If its rows don't add up to those in the store, an append was
stopped or made without the counts; then all are counted anew, under a new ``version``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.functions.predicates import all_present
from bulkload.operators.constraints import ConstraintViolation, orphan_flags
from bulkload.sources.tables import read_if_written

#: Parts of the table of keys. A small batch touches few of them, and only those are read.
PARTS = 64
_KEYS = ", ".join(f"{c} string" for c in S.UNIQUE_KEY) + ", rows bigint, version string, part int"
_KINDS = ", ".join(f"{c} string" for c in (*S.RESOURCE_KEY, "relationship")) + ", rows bigint, version string"
_TOTALS = "version string, rows bigint, duplicated bigint"


def _part() -> F.Column:
    return F.pmod(F.xxhash64(*S.UNIQUE_KEY), F.lit(PARTS)).cast("int")


def key_rows(grants: DataFrame) -> DataFrame:
    """Rows of each unique key; a key that holds a NULL never conflicts and is left out."""
    return grants.where(all_present(S.UNIQUE_KEY)).groupBy(*S.UNIQUE_KEY).agg(F.count(F.lit(1)).alias("rows"))


class StoreCounts:
    """The counts of the grant store at ``location``; opening them counts the store if they don't fit it."""

    def __init__(self, spark: SparkSession, location: str, resources: DataFrame, roles: DataFrame):
        self.spark, self.location, self.resources, self.roles = spark, location.rstrip("/"), resources, roles
        store = read_if_written(spark, self.location, S.GRANT_SCHEMA)
        # Counting rows reads only what the files say of themselves.
        held = store.count()
        totals = self._table("totals", _TOTALS).groupBy("version").agg(F.sum("rows").alias("rows"))
        fitting = totals.where(F.col("rows") == held).agg(F.max("version")).first()[0]
        self.recounted = fitting is None
        self.version = fitting or uuid.uuid4().hex
        if self.recounted:
            self._add(store, key_rows(store).agg(F.count_if(F.col("rows") > 1)).first()[0], held)

    def _table(self, name: str, schema: str) -> DataFrame:
        return read_if_written(self.spark, f"{self.location}.counts/{name}", schema)

    def _add(self, grants: DataFrame, duplicated: int, rows: int) -> None:
        version = F.lit(self.version).alias("version")
        keys = key_rows(grants).select("*", version, _part().alias("part"))
        keys.repartition("part").write.mode("append").partitionBy("version", "part").parquet(f"{self.location}.counts/keys")
        kinds = grants.groupBy(*S.RESOURCE_KEY, "relationship").agg(F.count(F.lit(1)).alias("rows"))
        kinds.select("*", version).coalesce(1).write.mode("append").partitionBy("version").parquet(f"{self.location}.counts/kinds")
        total = self.spark.createDataFrame([(self.version, rows, duplicated)], _TOTALS)
        total.coalesce(1).write.mode("append").parquet(f"{self.location}.counts/totals")

    def of_keys(self, grants: DataFrame) -> DataFrame:
        """Stored rows (``b``) of the unique keys that ``grants`` hold, from the parts where these lie."""
        touched = grants.where(all_present(S.UNIQUE_KEY)).select(*S.UNIQUE_KEY).distinct()
        parts = [r.part for r in touched.select(_part().alias("part")).distinct().collect()]
        keys = self._table("keys", _KEYS).where((F.col("version") == self.version) & F.col("part").isin(parts))
        return keys.join(touched, list(S.UNIQUE_KEY), "left_semi").groupBy(*S.UNIQUE_KEY).agg(F.sum("rows").alias("b"))

    def totals(self) -> DataFrame:
        """One row: base_count, base_dup, base_res and base_role, as counting the store would give them."""
        own = F.col("version") == self.version
        kinds = self._table("kinds", _KINDS).where(own).groupBy(*S.RESOURCE_KEY, "relationship").agg(F.sum("rows").alias("rows"))
        flagged = orphan_flags(kinds, self.resources, self.roles)
        orphans = [
            F.coalesce(F.sum(F.when(F.col(flag), F.col("rows"))), F.lit(0)).cast("bigint").alias(name)
            for flag, name in (("resource_orphan", "base_res"), ("role_orphan", "base_role"))
        ]
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for c, name in (("rows", "base_count"), ("duplicated", "base_dup"))]
        return self._table("totals", _TOTALS).where(own).agg(*sums).crossJoin(flagged.agg(*orphans))

    def newly_duplicated(self, grants: DataFrame) -> int:
        """Unique keys that would come to be held by two or more rows if ``grants`` were added."""
        both = key_rows(grants).join(self.of_keys(grants), list(S.UNIQUE_KEY), "left").fillna(0, ["b"])
        return both.agg(F.count_if((F.col("b") < 2) & (F.col("b") + F.col("rows") > 1))).first()[0]

    def append(self, grants: DataFrame, on_violation: str = "report") -> dict[str, int]:
        """Add grants to the store and to its counts; returns the violations that the store then has.

        With ``on_violation="fail"`` nothing is added if there would be any. ``grants`` must
        be a written table, as it is read several times.
        """
        grants = grants.select(*S.GRANT_COLUMNS)
        held, duplicated = self.totals().first(), self.newly_duplicated(grants)
        orphans = orphan_flags(grants, self.resources, self.roles).agg(
            F.count(F.lit(1)), F.count_if("resource_orphan"), F.count_if("role_orphan")
        )
        rows, resources, roles = orphans.first()
        after = {
            "duplicated_keys": held.base_dup + duplicated,
            "resource_orphans": held.base_res + resources,
            "role_orphans": held.base_role + roles,
        }
        if on_violation == "fail" and any(after.values()):
            raise ConstraintViolation(str(after))
        grants.write.mode("append").parquet(self.location)
        self._add(grants, duplicated, rows)
        return after
