"""Ranked lexical search of many items at once, by a dual tree over items and documents.

A document's score for an item sums, over the item's terms, the term's weight (rare terms
weigh more) times its damped frequency in the document. Both are integers, so scores are
exact and ties are real ties.

Items and documents each lie in a tree whose nodes hold the maximum of every coordinate
below them. The product of two nodes' maxima bounds the score of any pair below. Where it
is less than the weakest kth score of the node's items so far, none of these documents
can enter any of these rankings, and all are passed over together. What remains is
scored exactly.

Texts are read once: each leaves only its length and the items' terms that it holds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bulkload.session import cut_lineage

#: Items that are searched for together. More items take several passes.
ITEMS = 500
#: Children of a node, and rows of a leaf, in the trees of items and of documents.
ITEM_FAN, DOC_FAN = 8, 16
#: Numbers in the matrix of one tree of documents.
CELLS = 4_000_000

# ASCII letters and digits and all other characters beyond ASCII belong to terms.
_TERM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in UTF-8: runs of ASCII letters, lower-cased, digits and non-ASCII characters."""
    return (text or "").encode().translate(_TERM).split()


def _held_terms(places: dict[bytes, int]):
    """Each document's id, its number of terms, and how often it holds each term with a place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(x) for x in batch.column(1).to_pylist()]
            held = [Counter(map(places.get, own)) for own in found]
            for own in held:
                own.pop(None, None)
            ends = pa.array(np.cumsum([0, *map(len, held)]), pa.int32())
            lists = [pa.array([x for own in held for x in part(own)], pa.int32()) for part in (dict.keys, dict.values)]
            columns = [batch.column(0), pa.array(map(len, found), pa.int64()), *(pa.ListArray.from_arrays(ends, x) for x in lists)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "terms", "times"])

    return run


class ItemNode:
    """Items with the terms that they hold, the maxima of their counts, and their best documents so far."""

    def __init__(self, counts: np.ndarray, items: np.ndarray, k: int):
        """``counts``: how often each item (row) holds each term (column)."""
        self.items, self.terms = items, np.flatnonzero(counts[items].any(axis=0))
        own = counts[np.ix_(items, self.terms)].astype(float)
        self.most = own.max(axis=0, initial=0)
        parts = np.array_split(items, min(ITEM_FAN, -(-len(items) // ITEM_FAN))) if len(items) > ITEM_FAN else []
        self.children = [ItemNode(counts, part, k) for part in parts]
        self.k, self.counts = k, None if parts else own
        # Of each item, rows (-score, id is NULL, id), the best first.
        self.best = [np.empty((0, 3), np.int64) for _ in items] if not parts else []

    def weakest(self) -> np.ndarray:
        """The score that a document needs to enter each item's ranking."""
        if self.children:
            return np.concatenate([child.weakest() for child in self.children])
        return np.array([1 if len(x) < self.k else -x[-1, 0] for x in self.best])

    def leaves(self) -> Iterator[ItemNode]:
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Rank documents (rows of ``scores``, of ``ids``) among the best of each item."""
        for i, (best, least) in enumerate(zip(self.best, self.weakest(), strict=True)):
            good = np.flatnonzero(scores[:, i] >= least)
            if len(good):
                rows = np.concatenate((best, np.column_stack((-scores[good, i].astype(np.int64), ids[good]))))
                self.best[i] = rows[np.lexsort(rows.T[::-1])[: self.k]]


def item_order(counts: np.ndarray) -> np.ndarray:
    """Items in an order that puts those with common terms together."""
    rarity = counts.any(axis=0) / np.maximum(1, (counts > 0).sum(axis=0))
    left, order = np.ones(len(counts), bool), []
    shares = ((counts > 0) * rarity).astype(float)
    while left.any():
        first = int(np.argmax(left))
        near = np.flatnonzero(left)
        near = near[np.argsort(-(shares[near] @ (counts[first] > 0)), kind="stable")][:ITEM_FAN]
        near = np.union1d(near[: ITEM_FAN - 1], [first])
        left[near] = False
        order += near.tolist()
    return np.array(order, np.int64)


class DocTree:
    """Documents as rows of a matrix, in an order that puts similar ones together, and the maxima of its nodes."""

    def __init__(self, gains: np.ndarray, ids: np.ndarray, root: ItemNode):
        """``gains``: what each term (column) adds to the score of each document (row)."""
        # By the group of items that a document suits best, and there by how well.
        suits = np.column_stack([gains[:, leaf.terms] @ leaf.most for leaf in root.leaves()])
        order = np.lexsort((-suits.max(axis=1), suits.argmax(axis=1)))
        self.gains, self.ids = gains[order], ids[order]
        self.levels = [self.gains]
        while len(self.levels[-1]) > 1:
            self.levels.append(np.maximum.reduceat(self.levels[-1], np.arange(0, len(self.levels[-1]), DOC_FAN)))

    def search(self, node: ItemNode, level: int | None = None, places: np.ndarray | None = None) -> int:
        """Update the rankings below an item node from the documents below these places of a level.

        Returns the number of documents that were scored, once for each leaf of items.
        """
        if level is None:
            level, places = len(self.levels) - 1, np.zeros(1, np.int64)
        if node.children:
            if level:
                level, places = level - 1, self._below(level, places, node.terms, node.most[:, None], node.weakest().min())
            return sum(self.search(child, level, places) for child in node.children) if len(places) else 0
        # A leaf's items are single nodes: each has a bound of its own.
        while level and len(places):
            level, places = level - 1, self._below(level, places, node.terms, node.counts.T, node.weakest())
        if len(places):
            node.add(self.gains[np.ix_(places, node.terms)] @ node.counts.T, self.ids[places])
        return len(places)

    def _below(self, level: int, places: np.ndarray, terms: np.ndarray, counts: np.ndarray, least) -> np.ndarray:
        """Children of those places that may hold a document good enough for one of the items."""
        # All numbers are whole and below 2^53, so these sums are exact.
        bound = self.levels[level][np.ix_(places, terms)] @ counts
        near = places[(bound >= least).any(axis=1)]
        below = (near[:, None] * DOC_FAN + np.arange(DOC_FAN)).ravel()
        return below[below < len(self.levels[level - 1])]


def _search(counts: np.ndarray, weights: np.ndarray, documents: int, length: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = ItemNode(counts, item_order(counts), k)
        together = max(DOC_FAN, CELLS // max(1, len(weights)))
        for batch in batches:
            for i in range(0, len(batch), together):
                rows = batch.slice(i, together)
                n = rows.column(1).to_numpy()
                long = 100 - 25 + 25 * n * documents // length
                held = rows.column(2)
                doc = np.repeat(np.arange(len(rows)), held.value_lengths().to_numpy())
                term, times = held.flatten().to_numpy(), rows.column(3).flatten().to_numpy().astype(np.int64)
                gains = np.zeros((len(rows), len(weights)))
                gains[doc, term] = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * long[doc]))
                name = rows.column(0)
                ids = np.column_stack((np.asarray(name.is_null()).astype(np.int64), name.fill_null(0).to_numpy()))
                DocTree(gains, ids, root).search(root)
        for leaf in root.leaves():
            for item, best in zip(leaf.items.tolist(), leaf.best, strict=True):
                columns = [pa.array(np.full(len(best), item)), pa.array(best[:, 2], mask=best[:, 1] > 0), pa.array(-best[:, 0])]
                yield pa.RecordBatch.from_arrays(columns, names=["item", "id", "score"])

    return run


def _search_block(docs: DataFrame, items: list[tuple], k: int) -> DataFrame | None:
    """Rankings of a block of items: item (its place in the block), rank, id and score."""
    held = [Counter(terms(text)) for _, text in items]
    places = {term: i for i, term in enumerate(sorted(set().union(*held)))}
    if not places:
        return None
    counts = np.zeros((len(items), len(places)), np.int64)
    for item, own in enumerate(held):
        for term, times in own.items():
            counts[item, places[term]] = times

    found = cut_lineage(docs.mapInArrow(_held_terms(places), "id long, n long, terms array<int>, times array<int>"))
    documents, length = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not documents:
        return None
    # At most one row for each term of the block.
    frequency = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency.get(i, 0) + 1))) for i in range(len(places))]
    best = found.filter(F.size("terms") > 0).mapInArrow(_search(counts, np.array(weights), documents, length, k), "item long, id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(
    docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each item: item id, rank (from 1), document id and score.

    Only scores above 0 count, so an item may have fewer documents, or none. Equal scores
    rank by ascending id, a NULL id last. A NULL text has no terms. Every row counts as a
    document or item of its own, repeated ones too. Items pass through the driver in
    blocks of ``ITEMS``; all documents are searched for each block. Other columns are ignored.
    """
    spark, named = docs.sparkSession, items.select(F.col(item_id).alias("item_id"), F.col(text).cast("string").alias("text"))
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    kind, rows = named.select(F.lit(0).cast("long").alias("item"), "item_id").schema, named.toLocalIterator()
    out = spark.createDataFrame([], kind).selectExpr("item_id", "0 AS rank", "0L AS id", "0L AS score")
    while block := [tuple(r) for r in islice(rows, ITEMS)]:
        best = _search_block(texts, block, k)
        if best is not None:
            names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], kind)
            out = out.union(best.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score"))
    return out.withColumnsRenamed({"item_id": item_id, "id": doc_id})
