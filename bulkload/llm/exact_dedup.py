"""Exact duplicates by a tree of merges over digests.

Rows are dealt into runs. Each run keeps one row a digest: the identifier to retain and
the number of copies. Runs then merge ``FAN`` at a time, level by level, until one is
left. A text that a third of all rows repeat shrinks to one row a run before its copies
meet, and no task ever sees more than ``FAN`` rows of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkload.llm.words import lower_ascii
from bulkload.session import cut_lineage

#: Runs that merge into one at each level, and levels; together they give FAN ** LEVELS first runs.
FAN, LEVELS = 16, 3


def merge_runs(digests: DataFrame, key: list[str], identifier: str) -> DataFrame:
    """The largest identifier and the number of rows of each key: columns key, keep_id, group_size."""
    run = F.pmod(F.xxhash64(identifier), F.lit(FAN**LEVELS))
    level = digests.groupBy(run.alias("run"), *key).agg(F.max(identifier).alias("keep_id"), F.count("*").alias("group_size"))
    for _ in range(LEVELS):
        merged = F.floor(F.col("run") / FAN).alias("run")
        level = level.groupBy(merged, *key).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return level.drop("run")


def _digests(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    raw = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), raw.alias("raw"), lower_ascii(raw).alias("normal"))
    return rows.select(
        F.struct("id", F.xxhash64("raw").alias("raw"), F.monotonically_increasing_id().alias("place")).alias("row"),
        F.unhex(F.sha2("normal", 256)).alias("digest"),
        F.octet_length("normal").alias("n_bytes"),
        F.xxhash64("normal").alias("second"),
    )


#: Rows are copies if all of these agree: the SHA-256 digest, verified by length and a second hash.
KEY = ["digest", "n_bytes", "second"]


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row, which row of equal texts stays: id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical after lower-casing A to Z; NULL counts as empty.
    The row with the largest id stays, a NULL id counting as the smallest, and just one
    row if several share that id. ``text_sha256`` is the normalised text's digest in hex.
    """
    rows = cut_lineage(_digests(docs, doc_id, text))
    return rows.join(merge_runs(rows, KEY, "row"), KEY).select(
        F.col("row.id").alias(doc_id),
        F.col("keep_id.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each text, the one that ``find_copies`` marks as kept."""
    kept = merge_runs(cut_lineage(_digests(docs, doc_id, text)), KEY, "row").select("keep_id.id", "keep_id.raw")
    raw = F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))
    same = F.col(doc_id).cast("long").eqNullSafe(kept["id"]) & (F.col("dedup: raw") == kept["raw"])
    # Rows that share both id and text pass together; one of them is enough.
    return docs.withColumn("dedup: raw", raw).join(kept, same, "left_semi").dropDuplicates([doc_id, "dedup: raw"]).drop("dedup: raw")
