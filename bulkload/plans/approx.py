"""Cheap estimates over large inputs: distinct counts, heavy hitters, quantiles, outcome shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkload.plans.batch import feed_batches
from bulkload.plans.classify import OUTCOMES, union_all
from bulkload.sources.tables import Tables, tables


def approx_distinct_accessors_per_service(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accessors per service by HyperLogLog++ (about 1% relative error)."""
    g = tables(spark, root).grants
    return g.groupBy("service_name").agg(F.approx_count_distinct("accessor_id", 0.01).cast("double").alias("accessors"))


def approx_top_accessors(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Accessors carrying at least ``min_share`` of grant feed rows, with their row counts.

    Counting every accessor is one map-side-combined aggregation, so the heavy
    hitters come out exact at the cost of an approximation.
    """
    f = tables(spark, root).grant_feed
    total = f.agg(F.count(F.lit(1)).alias("_n"))
    per = f.where(F.col("accessor_id").isNotNull()).groupBy("accessor_id").agg(F.count(F.lit(1)).alias("rows"))
    return per.crossJoin(F.broadcast(total)).where(F.col("rows") >= F.col("_n") * min_share).select(
        "accessor_id", F.col("rows").cast("double").alias("rows")
    )


def approx_grants_per_accessor_quantiles(spark: SparkSession, root: str, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentiles of stored grants per accessor (Greenwald-Khanna)."""
    g = tables(spark, root).grants
    per = g.groupBy("accessor_id").agg(F.count(F.lit(1)).alias("g"))
    est = per.agg(F.percentile_approx("g", list(qs), 10_000).alias("_v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("_z")
    ).select(F.col("_z.q").cast("double").alias("q"), F.col("_z.value").cast("double").alias("value"))


def outcome_shares(t: Tables, feed: str) -> DataFrame:
    """Share of a feed's rows that each outcome takes; ``refused`` holds the rows of refused files."""
    batches = feed_batches(t, feed)
    kept = batches.classified().agg(*[F.sum(o).alias(o) for o in OUTCOMES])
    rows = batches.files.agg(F.sum("rows").alias("_n"), F.sum(F.when(F.col("refused"), F.col("rows"))).alias("refused"))
    share = lambda o: F.coalesce(F.col(o) / F.nullif(F.col("_n"), F.lit(0)), F.lit(0.0)).cast("double")
    shares = [F.struct(F.lit(o).alias("outcome"), share(o).alias("share")) for o in (*OUTCOMES, "refused")]
    return kept.crossJoin(F.broadcast(rows)).select(F.lit(feed).alias("feed"), F.inline(F.array(*shares)))


def approx_outcome_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, the share of rows each load outcome takes (each file loaded alone), refused included.

    Every row is classified: rows are grouped before they meet the store, so a sample would
    save little, and heavily repeated rows would distort it.
    """
    t = tables(spark, root)
    return union_all([outcome_shares(t, f) for f in ("case", "annotation", "grant")])
