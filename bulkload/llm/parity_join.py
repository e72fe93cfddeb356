"""Jaccard self-join of documents' word shingles by parity sketches.

A document's set holds its distinct shingles of ``words`` consecutive words. Two sets
link when ``100 * |A & B| >= percent * |A | B|``. Every shingle's hash falls into one
of k cells of a sketch, and a cell keeps the XOR of its hashes. A shingle that only one
of two sets has changes one cell, so the number of cells that differ (the sketches'
Hamming distance) is at most the size of the symmetric difference. Linked sets differ
in at most D shingles, where D follows from their size band; with more than D cells,
some cell must agree, and joining on single cells finds every linked pair.

Pairs are not listed within a group of sets that share a cell. Each set is first
verified against one hub of its group. Only sets that still lie in different components
are then compared with each other, by the parity of single bits in blocks, and pairs
whose bits differ too much for a link are never emitted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bulkload.llm.graphs import components
from bulkload.llm.words import hashed_words, mix, row_key, shingles
from bulkload.session import StageTables

#: Sets of one group that are compared with each other in one block.
BLOCK = 2000
#: Rounds in which every set is verified against a hub before sets are compared in blocks.
HUB_ROUNDS = 2


class Bands:
    """Size bands of a threshold. Join i pairs sets whose smaller one lies in band i."""

    def __init__(self, percent: int):
        self.percent, self.last, self._cells, low = percent, [], {}, 1
        while low < 1 << 40:
            # Two steps of the largest size ratio that linked sets can have.
            self.last.append(max(low, low * 100 * 100 // percent**2))
            low = self.last[-1] + 1

    def joins(self, size: int) -> list[int]:
        """Joins in which a set of this size takes part."""
        own = bisect_left(self.last, size)
        before = own > 0 and size * self.percent <= 100 * self.last[own - 1]
        return [own - 1, own] if before else [own]

    def most_different(self, join: int) -> int:
        """Largest symmetric difference of linked sets in this join."""
        small = self.last[join]
        return (small + small * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)

    def cells(self, different: int) -> tuple[int, int, np.ndarray]:
        """Spare cells beyond the D + 1 needed, their number in all, and the hash at which each begins."""
        if different not in self._cells:
            spare = 3 + different // 8
            k = different + 1 + spare
            self._cells[different] = spare, k, np.array([i * (1 << 64) // k for i in range(k)], np.uint64)
        return self._cells[different]


def cell_keys(hashes: np.ndarray, bands: Bands) -> list[tuple[int, int, np.ndarray]]:
    """For each join of a set, given as sorted distinct hashes: (join, keys it can spare, keys).

    At least ``spare + 1`` cells of linked sets agree. Empty cells are left out, each at
    the price of one spare key; only a set with more empty cells than that keeps them.
    Whichever keys two linked sets have in common, one of them remains after each set
    has dropped as many of its most frequent keys as it can spare.
    """
    running = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mix(~hashes))))
    out = []
    for join in bands.joins(len(hashes)):
        different = bands.most_different(join)
        if different:
            spare, k, begins = bands.cells(different)
            at = np.append(np.searchsorted(hashes, begins), len(hashes))
            cells = running[at[1:]] ^ running[at[:-1]]
            keys = mix(cells + mix(np.arange(k, dtype=np.uint64) + np.uint64(join << 40)))
            full = cells != 0
            left = spare - (k - int(np.count_nonzero(full)))
            out.append((join, left, keys[full]) if left >= 0 else (join, 0, keys))
    return out


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, counts, hashes in hashed_words(texts):
        full = shingles(hashes, words)
        end = 0
        for n in counts.tolist():
            own = full[end : end + n - words + 1] if n >= words else shingles(hashes[end : end + n], words)
            yield np.unique(own)
            end += n


def set_id(hashes: np.ndarray) -> int:
    """One number for a set: equal sets have equal ids; 0 for the empty set."""
    return int(np.bitwise_xor.reduce(mix(~hashes)).astype(np.int64)) if len(hashes) else 0


def parity_bits(hashes: np.ndarray) -> bytes:
    """Parity of the shingles on each bit of a sketch of at least one bit a shingle."""
    bits = max(64, 1 << max(0, len(hashes) - 1).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def _describe(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), set()
        for batch in batches:
            nodes, sizes, joins = [], [], []
            for hashes in shingle_sets(batch.column(1), words):
                nodes.append(node := set_id(hashes))
                sizes.append(len(hashes))
                # Copies within a task are described once.
                joins.append([] if node in seen or not len(hashes) else cell_keys(hashes, bands))
                seen.add(node)
            flat = [x for own in joins for x in own]
            kind = pa.list_(pa.struct([("part", pa.int32()), ("spare", pa.int32()), ("keys", pa.list_(pa.int64()))]))
            ends = np.cumsum([0, *(len(k) for _, _, k in flat)], dtype=np.int32)
            keys = np.concatenate([k for _, _, k in flat]).astype(np.int64) if flat else np.empty(0, np.int64)
            parts = pa.StructArray.from_arrays(
                [
                    pa.array([j & 1 for j, _, _ in flat], pa.int32()),
                    pa.array([s for _, s, _ in flat], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys)),
                ],
                fields=list(kind.value_type),
            )
            offsets = pa.array(np.cumsum([0, *map(len, joins)], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(nodes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(offsets, parts),
                ],
                names=["id", "row", "node", "size", "joins"],
            )

    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), words))
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            flat = np.concatenate(sets).astype(np.int64) if sets else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    pa.array([parity_bits(x) for x in sets], pa.binary()),
                ],
                names=["node", "hashes", "bits"],
            )

    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes whose sets link, checked on the whole sets."""
    common = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - common
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("of_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("of_b")), "b")
        .filter(100 * common.cast("long") >= percent * either.cast("long"))
        .select("a", "b")
    )


def _folded(bits: bytes, size: int) -> np.ndarray:
    """A sketch of ``size`` bytes. Positions are the lowest bits of a hash, so longer ones fold."""
    x = np.frombuffer(bits, np.uint8)
    while len(x) > size:
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return x


def _near(percent: int, key: int, mixed: bool, node, root, size, half, bits, keys) -> Iterator[tuple[int, int]]:
    """Pairs of one block, or of two, whose bits allow a link and that lie in different components.

    A pair may share several keys; it is named under the least of them.
    """
    short = min(map(len, bits))
    sketches = np.stack([_folded(x, short) for x in bits]).view(np.uint64)
    for i in range(len(node)):
        others = np.flatnonzero((root != root[i]) & ((half > half[i]) if mixed else (node > node[i])))
        if len(others):
            apart = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            for j in others[apart * (100 + percent) <= (100 - percent) * (size[others] + size[i])].tolist():
                if min(set(keys[i]).intersection(keys[j])) == key:
                    yield min(node[i], node[j]), max(node[i], node[j])


def _compare(percent: int):
    """Goes through blocks, which lie in order of key, low and high, one after the other."""

    def pairs(rows: pa.Table, whole: bool) -> tuple[pa.Table, list[tuple[int, int]]]:
        place = np.stack([rows.column(c).to_numpy() for c in ("key", "low", "high")])
        cuts = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1).tolist(), *[rows.num_rows] * whole]
        node, root, size, half = (rows.column(c).to_numpy() for c in ("node", "root", "size", "half"))
        bits, keys = rows.column("bits").to_pylist(), rows.column("keys").to_pylist()
        found = []
        for i, j in zip(cuts[:-1], cuts[1:], strict=True):
            own = (x[i:j] for x in (node, root, size, half, bits, keys))
            found += _near(percent, place[0, i], place[1, i] != place[2, i], *own)
        # The last block may go on in the next batch.
        return rows.slice(cuts[-1]), found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, kind = None, pa.schema([("a", pa.int64()), ("b", pa.int64())])
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rest, found = pairs(pa.concat_tables([rest, rows]) if rest else rows, False)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], schema=kind)
        if rest:
            found = pairs(rest, True)[1]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], schema=kind)

    return run


def _members(described: DataFrame) -> DataFrame:
    """Sets (node) by the cells (key) that they share with another set, without spare keys."""
    # Tasks describe copies once each; one of them is enough, so only different sets share a cell.
    once = described.filter(F.size("joins") > 0).select("node", "joins").dropDuplicates(["node"])
    cells = once.select("node", F.explode("joins").alias("j")).select(
        "node", "j.part", "j.spare", F.explode("j.keys").alias("key")
    )
    shared = cells.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1")
    frequent = Window.partitionBy("node", "part").orderBy(F.desc("n"), "key")
    return shared.withColumn("place", F.row_number().over(frequent)).filter("place > spare").select("key", "node")


def _unresolved(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Members of groups that hold more than one component; root: the component."""
    if roots is not None:
        members = members.join(roots, "node", "left")
    root = F.coalesce("root", "node") if roots is not None else F.col("node")
    own = Window.partitionBy("key")
    return (
        members.withColumn("root", root)
        .withColumn("parts", F.min("root").over(own) != F.max("root").over(own))
        .filter("parts")
        .drop("parts")
    )


def _components(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every row's id, key (row), set (node) and size; and every set's least id and component (root)."""
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"), row_key(doc_id, text).alias("row"))
    kind = "id long, row long, node long, size long, joins array<struct<part: int, spare: int, keys: array<long>>>"
    stages = StageTables(docs.sparkSession)
    described = stages.cut("described", texts.mapInArrow(_describe(words, percent), kind))
    members = stages.cut("members", _members(described))

    # Whole sets are needed only where cells are shared; one text stands for its copies.
    sized = described.filter("size > 0").groupBy("node").agg(F.min("id").alias("id"), F.min("row").alias("row"))
    chosen = members.select("node").distinct().join(sized.select("node", "row"), "node")
    sets = stages.cut(
        "sets",
        texts.join(chosen, "row")
        .select("node", "text")
        .mapInArrow(_full_sets(words), "node long, hashes array<long>, bits binary")
        .dropDuplicates(["node"]),
    )

    links, roots = None, None
    for turn in range(HUB_ROUNDS):
        groups = _unresolved(members, roots)
        order = F.struct(F.xxhash64("node", F.lit(turn)), "node", "root")
        hub = F.min(order).over(Window.partitionBy("key"))
        pairs = (
            groups.withColumn("hub", hub)
            .filter("hub.root != root")
            .select(F.least("hub.node", "node").alias("a"), F.greatest("hub.node", "node").alias("b"))
            .distinct()
        )
        found = _linked(pairs, sets, percent)
        links = stages.cut(f"links-{turn}", found if links is None else links.union(found))
        roots = components(links)

    place = Window.partitionBy("key").orderBy("node")
    apart = stages.cut("apart", _unresolved(members, roots))
    stages.drop("members")
    blocks = (
        apart.withColumn("half", F.floor((F.row_number().over(place) - 1) / BLOCK).cast("int"))
        .withColumn("last", F.max("half").over(Window.partitionBy("key")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
        .withColumn("low", F.least("half", "other"))
        .withColumn("high", F.greatest("half", "other"))
        .join(sets.select("node", "bits", F.size("hashes").cast("long").alias("size")), "node")
        .join(apart.groupBy("node").agg(F.collect_set("key").alias("keys")), "node")
    )
    by = ["key", "low", "high"]
    near = blocks.repartition(*by).sortWithinPartitions(*by).mapInArrow(_compare(percent), "a long, b long")
    links = stages.cut("links", links.union(_linked(near, sets, percent)))
    stages.drop("apart", "sets")

    named = sized.join(components(links), "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    return described.select("id", "row", "node", "size"), named


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Component of every document under "shingle sets link": id, n_shingles, component_id.

    ``component_id`` is the least id that links reach, the document's own included. A text
    with fewer than ``words`` words has one shingle, its whole sequence. A NULL text or one
    without words has none, links with nothing and is its own component. Letters A to Z
    match their lower case. Rows are kept as they come: repeated rows and rows that share
    an id each give a row; a NULL id stays NULL and never names a component unless all of
    its component's ids are NULL. Other columns of ``docs`` are ignored.
    """
    described, named = _components(docs, doc_id, text, words, percent)
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    component = named.join(least, "root").select("node", "component_id")
    return described.join(component, "node", "left").select(
        F.col("id").alias(doc_id),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with one row of each component: that with the least id, a NULL id counting as the largest.

    Texts without words all stay. Rows that agree in both id and text stay or go together.
    """
    described, named = _components(docs, doc_id, text, words, percent)
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    placed = described.filter("size > 0").select("node", "row", place.alias("place"))
    first = placed.groupBy("node").agg(F.min("place").alias("first")).join(named.select("node", "root"), "node")
    kept = first.join(first.groupBy("root").agg(F.min("first").alias("kept")), "root").select("node", "kept")
    others = placed.join(kept, "node").filter(F.col("row") != F.col("kept.row")).select(F.col("row").alias("near: copy")).distinct()
    return docs.join(others, row_key(doc_id, text) == F.col("near: copy"), "left_anti")
