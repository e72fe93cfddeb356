"""Declarative descriptions of the three batch layouts and how each becomes grants.

A :class:`FeedSpec` says how a feed's raw text is typed, which columns make two rows
copies, which store columns a row is matched against, which columns are required,
which lookups validate it, and how an accepted row maps to grant rows. The load
plans in :mod:`bulkload.plans.classify` and :mod:`bulkload.plans.upload_order` are
written once against this description.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.functions import text as TX


@dataclass(frozen=True)
class FeedSpec:
    name: str
    # Data columns in file order, as the load types them.
    columns: tuple
    # Columns after typing that identify a distinct row (adds derived columns).
    group_columns: tuple
    # Copies must agree on these and hold no NULL in them ...
    dedupe_strict: tuple
    # ... and agree on these, where NULL equals NULL.
    dedupe_null_safe: tuple
    # (row column, store column) pairs compared with the store; NULL never matches
    # except in ``present_null_safe`` (named by row column).
    present_on: tuple
    present_null_safe: tuple = ()
    # Only store rows with this (column, value) are compared.
    present_scope: tuple | None = None
    # A NULL in any of these rejects the row.
    required: tuple = ()
    # Column checked against resource names, or None when the triple is checked.
    resource_name_column: str | None = None
    # (service, type, name) row columns checked as a triple.
    resource_triple: tuple | None = None
    # Column checked against role names; ``role_optional`` lets NULL pass.
    role_column: str | None = None
    role_optional: bool = False
    # (new column, column it comes from, function of that column) per derived column.
    derived: tuple = ()
    # Whether equal grants of one file collapse into one.
    distinct_grants: bool = False
    # Typing: raw landed rows to typed rows plus refusal flags.
    prepare: Callable[[DataFrame], DataFrame] = field(default=None, compare=False)
    # Accepted distinct rows (``src_file`` plus group columns) to grant rows, keeping
    # the ``extra`` columns named.
    to_grants: Callable[[DataFrame, DataFrame], DataFrame] = field(default=None, compare=False)
    # Feed text columns written to the rejects table, in order.
    reject_columns: tuple = ()

    @property
    def present_row_columns(self) -> tuple:
        return tuple(r for r, _ in self.present_on)

    @property
    def id_columns(self) -> tuple:
        """Row columns matched with stored ids, but for those that lookups check or where NULL equals NULL."""
        others = {self.resource_name_column, self.role_column, *(self.resource_triple or ()), *self.present_null_safe}
        return tuple(r for r, s in self.present_on if s in S.ID_COLUMNS and r not in others)


def refusal_flags(df: DataFrame, bad_accessor=None, bad_permissions=None) -> DataFrame:
    """Add the per-row flags that refuse a whole file (a bad enum label, a bad integer)."""
    return df.withColumns(
        {
            "bad_accessor_type": bad_accessor if bad_accessor is not None else F.lit(False),
            "bad_permissions": bad_permissions if bad_permissions is not None else F.lit(False),
        }
    )


def prepare_case(df: DataFrame) -> DataFrame:
    """Case rows load as sent: no trimming, no typing, never refused."""
    return refusal_flags(df.select(*S.CASE_COLUMNS, S.SRC_FILE, S.RECEIVED_AT))


def prepare_annotation(df: DataFrame) -> DataFrame:
    """accessor_type is an enum when loading, so any other label refuses the file."""
    out = df.select(*S.ANNOTATION_COLUMNS, S.SRC_FILE, S.RECEIVED_AT)
    return refusal_flags(out, bad_accessor=~TX.is_label(F.col("accessor_type")))


def prepare_grant(df: DataFrame) -> DataFrame:
    """Type permissions as a 32-bit integer, check the enum, strip spaces from seven columns."""
    raw_perm = F.col("permissions")
    typed = {c: TX.trim_spaces(F.col(c)) for c in S.GRANT_TRIMMED}
    typed["permissions"] = TX.parse_int32(raw_perm)
    out = df.select(*S.GRANT_COLUMNS, S.SRC_FILE, S.RECEIVED_AT)
    flagged = refusal_flags(
        out,
        bad_accessor=~TX.is_label(F.col("accessor_type")),
        bad_permissions=raw_perm.isNotNull() & ~F.coalesce(TX.is_int32_text(raw_perm), F.lit(False)),
    )
    return flagged.withColumns(typed)


def case_grants(accepted: DataFrame, resources: DataFrame, extra=()) -> DataFrame:
    """One grant per resource registered under the case type's name (a name may have several).

    When ``resources`` carries ``since`` (the run that registered it), only resources
    registered by the row's run ``t`` count.
    """
    timed = ["since"] if "since" in resources.columns else []
    res = resources.select(
        F.col("resource_name").alias("case_type_id"), "service_name", "resource_type", *timed
    ).dropDuplicates()
    joined = accepted.join(res, "case_type_id")
    if timed:
        joined = joined.where(F.col("since") <= F.col("t"))
    return joined.select(
        "src_file",
        F.col("case_data_id").alias("resource_id"),
        F.lit("USER").alias("accessor_type"),
        F.col("user_id").alias("accessor_id"),
        F.lit("").alias("attribute"),
        F.lit(0).alias("permissions"),
        "service_name",
        F.col("case_type_id").alias("resource_name"),
        "resource_type",
        F.col("case_role").alias("relationship"),
        *extra,
    )


def annotation_grants(accepted: DataFrame, resources: DataFrame, extra=()) -> DataFrame:
    """Each row becomes one grant of the annotation service; texts with one mask collapse."""
    return accepted.select(
        "src_file",
        F.col("document_id").alias("resource_id"),
        "accessor_type",
        F.col("user_id").alias("accessor_id"),
        F.col("annotation_id").alias("attribute"),
        F.col("mask").alias("permissions"),
        F.lit("Annotations").alias("service_name"),
        "resource_name",
        F.lit("ANNOTATION").alias("resource_type"),
        F.lit(None).cast("string").alias("relationship"),
        *extra,
    )


def full_grants(accepted: DataFrame, resources: DataFrame, extra=()) -> DataFrame:
    """Ready-made grants pass through."""
    return accepted.select("src_file", *S.GRANT_COLUMNS, *extra)


CASE = FeedSpec(
    name="case",
    columns=S.CASE_COLUMNS,
    group_columns=S.CASE_COLUMNS,
    dedupe_strict=S.CASE_COLUMNS,
    dedupe_null_safe=(),
    present_on=(
        ("case_data_id", "resource_id"),
        ("case_type_id", "resource_name"),
        ("user_id", "accessor_id"),
        ("case_role", "relationship"),
    ),
    required=S.CASE_COLUMNS,
    resource_name_column="case_type_id",
    role_column="case_role",
    prepare=prepare_case,
    to_grants=case_grants,
    reject_columns=S.CASE_COLUMNS,
)

ANNOTATION = FeedSpec(
    name="annotation",
    columns=S.ANNOTATION_COLUMNS,
    group_columns=S.ANNOTATION_COLUMNS,
    dedupe_strict=S.ANNOTATION_COLUMNS,
    dedupe_null_safe=(),
    present_on=(
        ("document_id", "resource_id"),
        ("accessor_type", "accessor_type"),
        ("user_id", "accessor_id"),
        ("annotation_id", "attribute"),
        ("mask", "permissions"),
        ("resource_name", "resource_name"),
    ),
    present_scope=("resource_type", "ANNOTATION"),
    required=S.ANNOTATION_COLUMNS,
    resource_name_column="resource_name",
    derived=(("mask", "permissions", TX.permission_mask),),
    distinct_grants=True,
    prepare=prepare_annotation,
    to_grants=annotation_grants,
    reject_columns=S.ANNOTATION_COLUMNS,
)

GRANT = FeedSpec(
    name="grant",
    columns=S.GRANT_COLUMNS,
    group_columns=S.GRANT_COLUMNS,
    dedupe_strict=tuple(c for c in S.GRANT_COLUMNS if c != "relationship"),
    dedupe_null_safe=("relationship",),
    present_on=tuple((c, c) for c in S.GRANT_COLUMNS),
    present_null_safe=("relationship",),
    required=tuple(c for c in S.GRANT_COLUMNS if c != "relationship"),
    resource_triple=S.RESOURCE_KEY,
    role_column="relationship",
    role_optional=True,
    prepare=prepare_grant,
    to_grants=full_grants,
    reject_columns=S.GRANT_COLUMNS,
)

FEEDS = {"case": CASE, "annotation": ANNOTATION, "grant": GRANT}


def with_derived(spec: FeedSpec, df: DataFrame) -> DataFrame:
    """Add the columns that the feed derives from a row's values."""
    return df.withColumns({name: derive(F.col(source)) for name, source, derive in spec.derived})
