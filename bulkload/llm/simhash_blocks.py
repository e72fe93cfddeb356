"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits, found by blocks of bits.

A fingerprint bit is the majority vote of the hashes of a text's word shingles, repeats
included. Fingerprints are cut into ``BLOCKS`` blocks. Two that differ in at most d bits
agree on all but d blocks, so every close pair meets under some choice of
``BLOCKS`` - d whole blocks. With six blocks and three bits such a choice fixes about 32
bits, which keeps unrelated fingerprints apart in a corpus of billions of texts.

Only distinct fingerprints are compared. Within a group that shares its blocks, the
Hamming distances are checked, and a search from fingerprint to fingerprint returns links
that connect the same members as all close pairs would, one fewer than the members of
each component. A large group is dealt out in parts, and each two parts meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkload.llm.graphs import components
from bulkload.session import cut_lineage

BLOCKS = 6
#: Fingerprints of one group that are compared in one part.
PART = 4000
SEED = 42
#: Shingles whose bits are counted at once.
_CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """Bits set in over half of the shingles' XXH64 hashes; a text without words has none."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(found) - words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hash_of, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    hashes = np.fromiter((hash_of(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    for i in range(0, n, _CHUNK):
        bits = np.unpackbits(hashes[i : i + _CHUNK].astype(">u8").view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x, words) for x in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "print"])

    return run


def _keys(bits: int) -> Column:
    """One number for each choice of whole blocks: the choice and the fingerprint's bits there."""
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    chosen = [sum(masks[i] for i in choice) for choice in combinations(range(BLOCKS), BLOCKS - bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.array(*(F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("same")) for i, m in enumerate(signed)))


def close_links(prints: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links of at most ``bits`` differing bits that connect whatever all such links connect.

    ``prints`` are unsigned: numpy counts the bits of a negative number's absolute value.
    """
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = np.bitwise_count(left ^ at) <= bits
            if close.any():
                found = left[close]
                yield from ((int(at), int(x)) for x in found)
                reached.extend(found)
                left = left[~close]


def _link(bits: int):
    """Goes through groups, which lie in order of their keys, one after the other."""

    def links(rows: pa.Table, whole: bool) -> tuple[pa.Table, np.ndarray]:
        keys = np.stack([rows.column(c).to_numpy() for c in ("choice", "same", "low", "high")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), *[rows.num_rows] * whole]
        prints = rows.column("print").to_numpy().view(np.uint64)
        found = [x for i, j in zip(cuts[:-1], cuts[1:], strict=True) for x in close_links(prints[i:j], bits)]
        # The last group may go on in the next batch.
        return rows.slice(cuts[-1]), np.array(found, np.uint64).reshape(-1, 2).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rest, found = links(pa.concat_tables([rest, rows]) if rest else rows, False)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.T], names=["a", "b"])
        if rest:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links(rest, True)[1].T], names=["a", "b"])

    return run


def find_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column print) that connect all close ones."""
    keyed = prints.select("print", F.explode(_keys(bits)).alias("key")).select("print", "key.*")
    # The counts combine before the shuffle, and groups of one never reach the join.
    shared = keyed.groupBy("choice", "same").agg(F.count("*").alias("members")).filter("members > 1")
    parts = F.ceil(F.col("members") / PART)
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    met = (
        keyed.join(shared, ["choice", "same"])
        .withColumn("own", own)
        # A part meets every other one; a group of one part is a task's own.
        .withColumn("other", F.explode(F.when(parts > 1, F.sequence(F.lit(0), parts.cast("int") - 1)).otherwise(F.array(F.lit(0)))))
        .filter((F.col("own") != F.col("other")) | (parts == 1))
        .select("choice", "same", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    )
    by = ["choice", "same", "low", "high"]
    return met.repartition(*by).sortWithinPartitions(*by).mapInArrow(_link(bits), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, bits: int = 3
) -> DataFrame:
    """Fingerprint of every row and the least id that links reach: id, fingerprint, component_id.

    Letters A to Z match their lower case. A text with fewer than ``words`` words has one
    shingle, all of them. A NULL text or one without words has the fingerprint zero, which
    links like any other. Repeated rows and rows that share an id each give a row. A NULL
    id stays NULL and names no component, unless all ids there are NULL. Other columns of
    ``docs`` are ignored.
    """
    if not 0 <= bits < BLOCKS:
        raise ValueError(f"bits must be from 0 to {BLOCKS - 1}")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    described = cut_lineage(texts.mapInArrow(_fingerprints(words), "id long, print long"))
    distinct = cut_lineage(described.groupBy("print").agg(F.min("id").alias("least")))
    links = cut_lineage(find_links(distinct, bits))
    rooted = distinct.join(components(links), F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.select("print", "root").join(least, "root").select("print", "component_id")
    return described.join(named, "print").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
