"""Alignment of two tokenizers over the same texts, and how common each aligned pair of ids is.

Both tokenizers encode a text with one space before it, and their tokens are laid out by
bytes. Each token's start is looked up among the other side's tokens of the same document
(an as-of join); both directions together give every pair of tokens that overlap. Where
tokens of both sides end at the same byte, the text is cut into groups that translate
into each other as a whole.

Texts are aligned in batches. A batch counts its distinct pairs of ids before anything is
shuffled, so that a pair costs one row a batch, however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bulkload.llm.byte_bpe import byte_characters, cut_at_spaces
from bulkload.llm.katz import pack_sorted, unpack_sorted
from bulkload.llm.pieces import Pieces, kept
from bulkload.session import cut_lineage

#: Tokens of the first tokenizer that are aligned in one batch.
BATCH_TOKENS = 400_000
#: Words whose ids under the second tokenizer a worker remembers.
REMEMBERED = 300_000


class BytePieces:
    """The first side: a byte-level tokenizer of the tokenizers library."""

    def __init__(self, model: str):
        tokenizer = Tokenizer.from_str(model)
        # Strings of special tokens inside a text are ordinary text.
        tokenizer.encode_special_tokens = True
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        names = {i: name for name, i in tokenizer.get_vocab().items()}
        if tokenizer.normalizer is not None or not byte_of.keys() <= set(names.values()):
            raise ValueError("this tokenizer doesn't give back every text byte by byte")
        self.tokens = [bytes(byte_of[c] for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.pieces = Pieces(tokenizer, cut_at_spaces, " ", "\n")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(x, "<u4") for x in self.pieces.encode([" " + t for t in texts])]


class SpacePieces:
    """The second side: a sentencepiece model that puts a space before each text and falls back to bytes."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("a piece of this model reaches over a space")
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        #: Ids of words; None for a word that they don't give back.
        self.known: dict[str, bytes | None] = {}

    def _ids(self, text: str, ids: list[int]) -> bytes | None:
        same = b"".join(map(self.tokens.__getitem__, ids)) == f" {text}".encode()
        return np.array(ids, "<u4").tobytes() if same else None

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """Ids of each text; None where their bytes aren't those of the text."""
        # No piece reaches over a single space, so each word is encoded once. What isn't
        # given back only gets shorter, so no other word of the text makes up for it.
        words = [t.split(" ") for t in texts]
        words = [own if all(own) else [t] for own, t in zip(words, texts, strict=True)]
        new = set()
        for own in words:
            new.update(filterfalse(self.known.__contains__, own))
        new = list(new)
        full = len(self.known) >= REMEMBERED
        self.known.update(zip(new, map(self._ids, new, self.model.encode(new, num_threads=1)), strict=True))
        found = [list(map(self.known.__getitem__, own)) for own in words]
        for w in new if full else []:
            del self.known[w]
        return [None if None in own else np.frombuffer(b"".join(own), "<u4") for own in found]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, a_doc: np.ndarray, b_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens that overlap, from ends that rise over the documents of a batch."""
    sides = []
    for ends, doc in ((a_ends, a_doc), (b_ends, b_doc)):
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        sides.append(pd.DataFrame({"start": starts, "doc": doc, "place": np.arange(len(ends))}))
    a, b = sides
    over_a = pd.merge_asof(a, b, on="start", by="doc", suffixes=("", "_b"))
    over_b = pd.merge_asof(b, a, on="start", by="doc", suffixes=("", "_a"))
    # Tokens that start together found each other twice.
    later = a["start"].to_numpy()[over_b["place_a"]] < b["start"].to_numpy()
    return (
        np.concatenate((over_a["place"], over_b["place_a"][later])).astype(np.int64),
        np.concatenate((over_a["place_b"], over_b["place"][later])).astype(np.int64),
    )


class _Spelling:
    """Writes groups as text: ids of one side, a bar, ids of the other; groups parted by semicolons."""

    def __init__(self, ids: int):
        self.ids = ids
        self.words = [f"{i}{after}" for after in ",|;" for i in range(ids)]

    def write(self, a, b, a_last, b_last, a_group, b_group, docs: int, a_doc, b_doc) -> list[str]:
        words = np.concatenate((a + self.ids * a_last, b + 2 * self.ids * b_last))
        order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")
        flat = list(map(self.words.__getitem__, words[order].tolist()))
        ends = np.cumsum(np.bincount(a_doc, minlength=docs) + np.bincount(b_doc, minlength=docs)).tolist()
        return ["".join(flat[i:j])[:-1] for i, j in zip([0, *ends[:-1]], ends, strict=True)]


def _align(first: str, second: bytes):
    kind = pa.struct([("pair", pa.int64()), ("docs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        one, two = kept(first, lambda: BytePieces(first)), kept(str(hash(second)), lambda: SpacePieces(second))
        spelling = kept("spelling of groups", lambda: _Spelling(max(len(one.tokens), len(two.tokens))))
        lengths = [np.array([len(t) for t in side.tokens], np.int64) for side in (one, two)]
        part, done = TaskContext.get().partitionId(), 0
        ids: list = []
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            nonlocal done
            n = len(held)
            a, b = (np.concatenate(x).astype(np.int64) for x in zip(*held, strict=True))
            a_doc, b_doc = (np.repeat(np.arange(n), [len(x) for x in side]) for side in zip(*held, strict=True))
            a_ends, b_ends = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
            both = np.intersect1d(a_ends, b_ends, assume_unique=True)
            a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
            a_last[np.searchsorted(a_ends, both)] = b_last[np.searchsorted(b_ends, both)] = True
            a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
            groups = spelling.write(a, b, a_last, b_last, a_group, b_group, n, a_doc, b_doc)

            from_a, from_b = overlaps(a_ends, b_ends, a_doc, b_doc)
            pairs, place = np.unique((a[from_a] << 32) | b[from_b], return_inverse=True)
            # Links by document, and there by pair.
            links = np.sort(a_doc[from_a] * max(1, len(pairs)) + place)
            doc, place = np.divmod(links, max(1, len(pairs)))
            docs = np.bincount(place[np.diff(links, prepend=-1) > 0], minlength=len(pairs))
            n_links = np.bincount(doc, minlength=n)
            own = np.split(place.astype(np.uint64), np.cumsum(n_links)[:-1])
            seen = pa.StructArray.from_arrays([pa.array(pairs, pa.int64()), pa.array(docs, pa.int64())], fields=list(kind))
            # The batch's pairs go with its first row.
            lists = pa.ListArray.from_arrays(pa.array([0, *[len(pairs)] * n], pa.int32()), seen)
            done += 1
            counts = [np.bincount(a_doc, minlength=n), np.bincount(b_doc, minlength=n), np.bincount(a_doc, a_last, n), n_links]
            columns = {
                "id": pa.array(ids, pa.int64()),
                "batch": pa.array([(part << 32) + done] * n, pa.int64()),
                **{name: pa.array(x.astype(np.int64)) for name, x in zip(("n_a", "n_b", "n_groups", "n_links"), counts, strict=True)},
                "groups": pa.array(groups, pa.string()),
                "links": pa.array(map(pack_sorted, own), pa.binary()),
                "pairs": lists,
            }
            ids.clear()
            held.clear()
            return pa.RecordBatch.from_pydict(columns)

        nothing = np.empty(0, np.uint32)
        for batch in batches:
            for i in range(0, len(batch), 200):
                rows = batch.slice(i, 200)
                texts = rows.column(1).to_pylist()
                for name, text, a, b in zip(rows.column(0).to_pylist(), texts, one.encode(texts), two.encode(texts), strict=True):
                    ids.append(name)
                    held.append((a, b) if text and b is not None else (nothing, nothing))
                    size += len(a) + 1
                    if size >= BATCH_TOKENS:
                        yield flush()
                        size = 0
        if held:
            yield flush()

    return run


def align(docs: DataFrame, first: str, second: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens and groups of every text under both tokenizers.

    ``first`` is the JSON of a byte-level tokenizer, ``second`` a sentencepiece model.
    Columns: the id, n_a and n_b (tokens), n_groups, n_links (pairs of overlapping tokens)
    and groups (``a1,a2|b1;a3|b2,b3``: ids in order). ``batch``, ``links`` and ``pairs``
    serve ``count_pairs``. A text that is NULL or empty, or that either tokenizer doesn't
    give back byte by byte, has no tokens. Every row counts, repeated ones too; other
    columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    kind = "id long, batch long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, pairs array<struct<pair: long, docs: long>>"
    return rows.mapInArrow(_align(first, second), kind).withColumnRenamed("id", doc_id)


def _look_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over each document's links, from the counts of its batch's pairs."""
    places = counts.column("place").to_numpy()
    count, best = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
    count[places], best[places] = counts.column("count").to_numpy(), counts.column("best").to_numpy()
    own = [unpack_sorted(x).astype(np.int64) for x in rows.column("links").to_pylist()]
    rows = rows.drop(["batch", "links"])
    return rows.append_column("n_best", pa.array([int(best[x].sum()) for x in own], pa.int64())).append_column(
        "count_sum", pa.array([int(count[x].sum()) for x in own], pa.int64())
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Add n_best and count_sum to what ``align`` returns, of which any other columns may be left out.

    A pair's count is the number of rows whose text holds it linked. n_best: links whose
    count is the highest that their first id has; count_sum: the counts of all links.
    """
    rows = cut_lineage(aligned)
    pairs = rows.filter(F.size("pairs") > 0).select("batch", F.posexplode("pairs").alias("place", "x")).select("batch", "place", "x.*")
    total = cut_lineage(pairs.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("pair", 32)))
    # One row for each id of the first tokenizer, whatever the corpus.
    highest = F.broadcast(total.groupBy("a").agg(F.max("count").alias("highest")))
    judged = total.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    counts = pairs.join(judged, "pair").select(F.col("batch").alias("of"), "place", "count", "best")
    left = rows.drop("pairs")
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema if f.name not in ("batch", "links"))
    return left.groupBy("batch").cogroup(counts.groupBy("of")).applyInArrow(_look_up, f"{kind}, n_best long, count_sum long")
