"""Registering the lookup rows a batch names: candidates, whole-row differences, conflicts.

Seeding compares whole rows (``EXCEPT``): a stored role with the same name but other
attributes does not stop a candidate from being proposed, and such a proposal would
break the role key, so the run's role insert fails as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.functions.predicates import all_present
from bulkload.session import bounded_broadcast

LOOKUP_COLUMNS = {"services": S.SERVICE_COLUMNS, "resources": S.RESOURCE_COLUMNS, "roles": S.ROLE_COLUMNS}
LOOKUP_NAME = {"services": "service_name", "resources": "resource_name", "roles": "role_name"}


def distinct_keys(df: DataFrame, keys) -> DataFrame:
    """``GROUP BY`` without an aggregate: one row per distinct key, NULL forming one group."""
    return df.select(*keys).distinct()


def unstored(candidates: DataFrame, lookup: DataFrame, lookup_name: str, by=()) -> DataFrame:
    """Candidates equal to no stored row in every column (NULL equals NULL).

    ``by`` columns (such as ``src_file``) ride along and are not compared.
    """
    cols = list(LOOKUP_COLUMNS[lookup_name])
    stored = lookup.select(*cols).distinct()
    cond = [candidates[c].eqNullSafe(stored[c]) for c in cols]
    return candidates.join(bounded_broadcast(stored), cond, "left_anti").select(*by, *cols)


def role_conflicts(new_roles: DataFrame, roles: DataFrame, by=()) -> DataFrame:
    """New role rows whose name a stored role already holds (with other attributes)."""
    stored = roles.select(
        F.col("role_name").alias("_stored_name"), F.col("role_type").alias("stored_type")
    ).where(F.col("_stored_name").isNotNull())
    joined = new_roles.join(bounded_broadcast(stored), new_roles["role_name"] == F.col("_stored_name"))
    return joined.select(*by, "role_name", "stored_type", F.col("role_type").alias("proposed_type"))


def detail(lookup_name: str) -> F.Column:
    """A lookup row's columns other than its name, joined by '|' in lookup column order."""
    others = [c for c in LOOKUP_COLUMNS[lookup_name] if c != LOOKUP_NAME[lookup_name]]
    return F.concat_ws("|", *[F.col(c) for c in others])


def drop_null_names(candidates: DataFrame, lookup_name: str) -> DataFrame:
    """Leave out candidates with a NULL name part, so that no NULL key enters a lookup."""
    if lookup_name == "resources":
        return candidates.where(all_present(S.RESOURCE_KEY))
    return candidates.where(F.col(LOOKUP_NAME[lookup_name]).isNotNull())
