"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkload.session import StageTables


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the least of them: the larger neighbours, or the smaller ones."""
    ends = edges if not large else edges.union(edges.select("b", "a"))
    least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = ends.join(least, "a")
    if large:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Nodes with edges and the least node of their component: columns node, root.

    ``edges`` has two columns of node ids. Stars are drawn together in turns until
    every node points at its root, which takes a number of rounds logarithmic in the
    component's size; no node's neighbours are gathered in one row.
    """
    a, b = edges.columns
    now = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    stages, turn, state = StageTables(edges.sparkSession), 0, None
    while True:
        turn += 1
        now = stages.cut(f"stars-{turn}", _star(_star(now, large=True), large=False))
        stages.drop(f"stars-{turn - 1}")
        # The stars are final once a round changes nothing.
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct()
            )
