"""Positions and running totals in upload order without a single-partition window.

Files are numbered and counts accumulated in two levels: a window inside each
upload day (partitioned by day), plus an offset per day computed over the table of
days. The table of days is bounded by the calendar span of the uploads, not by the
data, so only that small table is ever ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bulkload.session import bounded_broadcast


def number_in_order(df: DataFrame, order, bucket: str, out: str = "run_no", within=()) -> DataFrame:
    """1-based position of each row in ``order``; ``bucket`` must not decrease in that order.

    ``within`` restarts the numbering per value (for example per feed).
    """
    within = list(within)
    w = Window.partitionBy(*within, bucket).orderBy(*order)
    local = df.withColumn("_pos", F.row_number().over(w))
    sizes = local.groupBy(*within, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out_df = local.join(bounded_broadcast(offsets, 100_000), [*within, bucket])
    return out_df.withColumn(out, (F.col("_off") + F.col("_pos")).cast("int")).drop("_off", "_pos")


def running_last(df: DataFrame, order, bucket: str, value: str, out: str, within=()) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` of rows strictly earlier in ``order``."""
    within = list(within)
    earlier = Window.partitionBy(*within, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_l", F.last(value, ignorenulls=True).over(earlier))
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = df.groupBy(*within, bucket).agg(F.max_by(value, place).alias("_e"))
    before = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.select(*within, bucket, F.last("_e", ignorenulls=True).over(before).alias("_o"))
    return local.join(offsets, [*within, bucket]).withColumn(out, F.coalesce("_l", "_o")).drop("_l", "_o")


def running_sum(
    df: DataFrame, order, bucket: str, values, suffix: str = "_before", within=()
) -> DataFrame:
    """For each value column ``v``, add ``v + suffix``: the sum over rows strictly earlier in ``order``."""
    within = list(within)
    w = Window.partitionBy(*within, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumns({f"_l_{v}": F.coalesce(F.sum(v).over(w), F.lit(0)) for v in values})
    totals = df.groupBy(*within, bucket).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *within, bucket, *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    joined = local.join(bounded_broadcast(offsets, 100_000), [*within, bucket])
    return joined.withColumns(
        {f"{v}{suffix}": (F.col(f"_l_{v}") + F.col(f"_o_{v}")).cast("bigint") for v in values}
    ).drop(*[f"_l_{v}" for v in values], *[f"_o_{v}" for v in values])
