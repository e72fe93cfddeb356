"""Classification of batch rows into load outcomes.

Instead of deleting from a staging table step by step, every distinct row of a file
(``src_file`` plus its typed values, NULLs grouping together) gets the number of its
copies that take each outcome, in the load's order: file duplicate, already present,
rejected, accepted. Flags come from left joins to distinct keys, so no step changes
the row count; rejects, counts and new grants all derive from this one frame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkload.functions import text as TX
from bulkload.functions.predicates import any_null
from bulkload.operators.dedupe import group_copies, mark_duplicates
from bulkload.operators.existing import NULL_SAFE_PREFIX, encode_null_safe, mark_present, projected_keys
from bulkload.operators.lookups import flag_unknown, flag_unknown_composite
from bulkload.plans.feeds import FeedSpec, with_derived
from bulkload.session import bounded_broadcast, cut_lineage

OUTCOMES = ("file_duplicate", "already_present", "rejected", "accepted")
#: Copies of one row that a task writes out in one go.
COPIES_TOGETHER = 10_000


def landed_files(spec: FeedSpec, prepared: DataFrame) -> DataFrame:
    """One row per batch file: feed, src_file, received_at, rows, refused and the reason.

    A file is refused whole when any row holds a value that doesn't fit its column's type,
    as the flags ``bad_<column>`` tell; the first such column is the reason.
    """
    flags = [c for c in prepared.columns if c.startswith("bad_") and c not in spec.columns]
    agg = prepared.groupBy("src_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        *[F.max(F.col(c)).alias(c) for c in flags],
    )
    reason = F.coalesce(*[F.when(F.col(c), F.lit(c.removeprefix("bad_"))) for c in flags], F.lit(None).cast("string"))
    return agg.select(
        F.lit(spec.name).alias("feed"),
        "src_file",
        "received_at",
        "rows",
        reason.isNotNull().alias("refused"),
        reason.alias("reason"),
    )


def loadable(prepared: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of files that are not refused (a broadcast anti-join on the small file list)."""
    refused = files.where("refused").select("src_file")
    return prepared.join(bounded_broadcast(refused), "src_file", "left_anti")


def pack_ids(df: DataFrame, columns) -> DataFrame:
    """``df`` with these text columns packed, so that shuffles move about half the bytes."""
    return df.withColumns({c: TX.pack_id(F.col(c)) for c in columns})


def unpack_ids(df: DataFrame, columns) -> DataFrame:
    return df.withColumns({c: TX.unpack_id(F.col(c)) for c in columns})


def distinct_rows(spec: FeedSpec, rows: DataFrame, packed: bool = False) -> DataFrame:
    """``src_file``, the typed values, derived columns and ``copies``; ids stay packed if ``packed``.

    The grouping is combined map-side before its shuffle, so a row repeated any
    number of times costs one partial row per task; the join with the store then
    shuffles the (much smaller) groups on their store-matching key. Repartitioning
    raw rows on that key first would save a shuffle but would send every copy of a
    heavily repeated row to one task.
    """
    rows = with_derived(spec, rows)
    rows = pack_ids(rows, spec.id_columns) if packed else rows
    rows, _ = encode_null_safe(rows, spec.present_row_columns, spec.present_null_safe)
    extra = [c for c in rows.columns if c.startswith(NULL_SAFE_PREFIX)]
    derived = [name for name, _, _ in spec.derived if name not in spec.group_columns]
    return group_copies(rows, ["src_file", *spec.group_columns, *derived, *extra])


def flag_validity(spec: FeedSpec, df: DataFrame, resources: DataFrame, roles: DataFrame) -> DataFrame:
    """Add ``missing``, ``unknown_resource``, ``unknown_role`` and ``invalid``."""
    df = df.withColumn("missing", any_null(spec.required))
    if spec.resource_name_column:
        df = flag_unknown(df, spec.resource_name_column, resources, "resource_name", "unknown_resource")
    else:
        df = flag_unknown_composite(
            df, list(spec.resource_triple), resources, ["service_name", "resource_type", "resource_name"],
            "unknown_resource",
        )
    if spec.role_column:
        df = flag_unknown(df, spec.role_column, roles, "role_name", "unknown_role", spec.role_optional)
    else:
        df = df.withColumn("unknown_role", F.lit(False))
    invalid = F.col("missing") | F.col("unknown_resource") | F.col("unknown_role")
    return df.withColumn("invalid", invalid)


def store_presence(spec: FeedSpec, groups: DataFrame, store: DataFrame, packed: bool = False) -> DataFrame:
    """Add ``in_store``; ``packed`` says that the ids in ``groups`` are packed."""
    keys = projected_keys(store, spec.present_on, spec.present_null_safe, spec.present_scope, distinct=False)
    keys = pack_ids(keys, spec.id_columns) if packed else keys
    return mark_present(groups, keys, spec.present_row_columns, spec.present_null_safe, "in_store")


def apply_outcomes(df: DataFrame, present: F.Column) -> DataFrame:
    """Spread the copies kept after deduplication over the remaining three outcomes."""
    rem = F.col("remaining")
    zero = F.lit(0).cast("bigint")
    return df.withColumns(
        {
            "already_present": F.when(present, rem).otherwise(zero),
            "rejected": F.when(~present & F.col("invalid"), rem).otherwise(zero),
            "accepted": F.when(~present & ~F.col("invalid"), rem).otherwise(zero),
        }
    )


def reject_reason() -> F.Column:
    return (
        F.when(F.col("missing"), F.lit("missing"))
        .when(F.col("unknown_resource"), F.lit("unknown_resource"))
        .when(F.col("unknown_role"), F.lit("unknown_role"))
    )


class FeedBatches:
    """One feed's files, each loaded alone against the store and lookups as given."""

    def __init__(self, spec: FeedSpec, raw: DataFrame, store: DataFrame, resources: DataFrame, roles: DataFrame):
        self.spec = spec
        self.prepared = spec.prepare(raw)
        self.files = cut_lineage(landed_files(spec, self.prepared))
        self.store = store
        self.resources = resources
        self.roles = roles

    def typed_rows(self) -> DataFrame:
        """Typed (and for grants trimmed) rows of files that are not refused."""
        return loadable(self.prepared, self.files)

    def groups(self) -> DataFrame:
        spec = self.spec
        g = distinct_rows(spec, self.typed_rows())
        return mark_duplicates(g, spec.dedupe_strict)

    def classified(self) -> DataFrame:
        """Every distinct row of every loadable file with its outcome counts and flags."""
        g = store_presence(self.spec, self.groups(), self.store)
        g = flag_validity(self.spec, g, self.resources, self.roles)
        return apply_outcomes(g, F.col("in_store"))

    def new_grants(self, classified: DataFrame | None = None) -> DataFrame:
        """Distinct grants each file would add, with its src_file.

        A grant equal to a stored grant in all nine columns would have matched the
        store on the feed's narrower key, so accepted rows never map to a stored
        grant and no further difference against the store is needed.
        """
        c = classified if classified is not None else self.classified()
        accepted = c.where(F.col("accepted") > 0)
        grants = self.spec.to_grants(accepted, self.resources)
        if self.spec.distinct_grants:
            grants = grants.dropDuplicates()
        return grants


def outcome_totals(classified: DataFrame, by=("src_file",)) -> DataFrame:
    return classified.groupBy(*by).agg(
        *[F.sum(o).cast("bigint").alias(o) for o in OUTCOMES]
    )


def expand_copies(df: DataFrame, count_col: str, number: str | None = None) -> DataFrame:
    """One row per copy counted in ``count_col`` (rows with 0 vanish); ``number`` names a column for the copy's number from 1.

    A large count is split into blocks that are dealt out before they are repeated, so
    the copies of one row are the work of many tasks.
    """
    n = F.col(count_col)
    last = F.floor((n - 1) / COPIES_TOGETHER)
    blocks = df.where(n > 0).withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    here = F.least(F.lit(COPIES_TOGETHER), n - F.col("_block") * COPIES_TOGETHER)
    dealt = blocks.repartition("_block", *df.columns)
    copies = dealt.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), here)))
    if number:
        copies = copies.withColumn(number, F.col("_block") * COPIES_TOGETHER + F.col("_copy"))
    return copies.drop("_copy", "_block")


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
