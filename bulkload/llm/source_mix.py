"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a target number of words. Its documents are taken whole, ``rate`` times
each on average: the whole part of the rate for certain, and one more copy with the
fractional part as probability. Pivotal rounding settles these probabilities two at a
time: it moves words from one document's share to the other's, at random but without
changing the expectation, until one share is 0 or 1. So the words that a source gives
stay at its target but for a part of one document.

Documents are dealt into leaves by a hash of their id. A leaf settles all its documents
but one, and the remainders of ``FAN`` leaves meet in the next level, up to one for each source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulkload.llm.words import word_count
from bulkload.session import cut_lineage

#: Documents in a leaf on average, and leaves whose remainders meet in one task.
LEAF, FAN = 20_000, 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Target of each source: columns source, source_size, target. ``sizes``: source, size.

    Sources in order of code points, NULL last, weigh ``weights`` in turn and share the sum
    of all sizes. A target stops at ``most`` times its source's size and the excess is
    shared anew by weight, until no target is above. That is the level L at which the sums
    of min(most * size, L * weight) use up the total, found from running sums over sources.
    """
    # One row a source: the only windows over a whole table are over this one.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    weighed = weighed.withColumn("cap", most * F.col("source_size"))
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    # If all sources before this one are full, the others share what is left at this level.
    before = F.sum("cap").over(fullest) - F.col("cap")
    others = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / others
    fits = F.when(level * F.col("weight") <= F.col("cap"), level)
    return (
        weighed.withColumn("level", fits)
        .withColumn("level", F.min_by("level", F.when(F.col("level").isNotNull(), F.col("cap") / F.col("weight"))).over(everything))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))
    )


def _settle(last: bool):
    """Round the shares of one group's documents; the one left over keeps its share unless ``last``."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["lot", "id", "size"], ignore_index=True)
        share, size = rows["share"].to_numpy(copy=True), rows["size"].to_numpy(float)
        draws = (rows["lot"].to_numpy(np.int64).view(np.uint64) >> np.uint64(11)).astype(float) / (1 << 53)
        open_ = None
        for i in np.flatnonzero((share > 0) & (share < 1)).tolist():
            if open_ is None:
                open_ = i
                continue
            # Words that can move from the open document to this one, and the other way.
            a, b = open_, i
            forth = min(share[a] * size[a], (1 - share[b]) * size[b])
            back = min((1 - share[a]) * size[a], share[b] * size[b])
            moved = forth if draws[b] * (forth + back) < back else -back
            share[a] -= moved / size[a]
            share[b] += moved / size[b]
            for k in (a, b):
                if min(share[k], 1 - share[k]) < 1e-9:
                    share[k] = round(share[k])
            left = [k for k in (a, b) if 0 < share[k] < 1]
            open_ = left[0] if left else None
        if last and open_ is not None:
            share[open_] = float(draws[open_] < share[open_])
        return rows.assign(share=share)

    return run


def _lot(doc_id: str, text: str) -> Column:
    """Orders the documents and draws for them; the text's hash tells rows that share an id apart."""
    return F.xxhash64(doc_id, text, F.lit("mix"))


def mix(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[int, ...] = (5, 2, 1), most: int = 3,
) -> DataFrame:
    """How often the mix takes each row: id, size, source_size, target, copies, taken.

    ``size`` counts words, ``taken`` is copies * size, ``target`` the source's. A rerun over
    the same rows gives the same copies, however Spark splits the work. NULL or empty texts
    have size 0 and are taken as often as the rate's whole part. A NULL source is a source
    of its own. Repeated rows and rows that share an id are rounded one by one.
    """
    columns = [F.col(doc_id).cast("long").alias("id"), F.col(source).cast("string").alias("source"), word_count(F.col(text).cast("string")).alias("size")]
    sized = cut_lineage(docs.select(*columns, _lot(doc_id, text).alias("lot")))
    targets = source_targets(sized.select("source", "size"), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    whole = F.floor(rate + 1e-12)
    part = F.when(F.col("size") > 0, F.greatest(rate - whole, F.lit(0.0))).otherwise(0.0)
    leaves = -(-sized.count() // LEAF) or 1
    now = joined.withColumn("whole", whole).withColumn("share", part).withColumn("leaf", F.pmod(F.hash("lot"), F.lit(leaves)).cast("long"))
    settled = None
    while True:
        last = leaves == 1
        done = cut_lineage(now.groupBy("source", "leaf").applyInPandas(_settle(last), now.schema))
        fixed = done.filter("share = 0 or share = 1")
        settled = fixed if settled is None else settled.union(fixed)
        if last:
            break
        leaves = -(-leaves // FAN)
        now = done.filter("share > 0 and share < 1").withColumn("leaf", F.floor(F.col("leaf") / FAN))
    copies = (F.col("whole") + F.col("share")).cast("long")
    return settled.select(
        F.col("id").alias(doc_id), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"), "lot"
    )


def take(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``mix`` takes it, with all its columns."""
    taken = mix(docs, doc_id, text, **settings).filter("copies > 0")
    key = [F.col(doc_id).alias("mix: id"), F.col("lot").alias("mix: lot")]
    copies = taken.groupBy(*key).agg(F.sum("copies").alias("mix: copies"))
    same = F.col(doc_id).cast("long").eqNullSafe(F.col("mix: id")) & (F.col("mix: own lot") == F.col("mix: lot"))
    # Rows that share both id and text have their copies added up; one of them stands for all.
    rows = docs.withColumn("mix: own lot", _lot(doc_id, text)).join(copies, same).dropDuplicates([doc_id, "mix: own lot"])
    return rows.withColumn("mix: copy", F.explode(F.sequence(F.lit(1), F.col("mix: copies")))).select(docs.columns)
