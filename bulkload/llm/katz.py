"""Katz backoff n-gram model of a corpus, and the log-probability of every text under it.

The probability of a token after others is its Good-Turing discounted relative count if
they were seen together in training, and else the backoff weight of the earlier tokens
times the probability of the token after all but the first of them. A token alone backs
off to the mass of unknown words. Backoff weights are chosen so that each conditional distribution sums to one.

Texts are packed into batches of about ``BATCH_TOKENS`` tokens. Each batch asks for the
corpus counts of its own distinct n-grams once; the counts live in a table
partitioned by ranges of the n-grams' hashes. A frequent n-gram therefore costs one
entry a batch, however many texts hold it, and no table of counts is ever sent whole
to a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkload.llm.words import hashed_words, mix
from bulkload.session import StageTables

BATCH_TOKENS = 1_000_000
#: Parts in which batches meet the counts they asked for, so that disks hold the copies of one part at a time.
SLICES = 3
#: Counts above this are taken as reliable and not discounted.
RELIABLE = 5
#: Added to a context's count, so that some mass is left even where no count is discounted.
RESERVE = 0.5
#: What batches add to a context's weight is sent in these parts of one: few bytes, and sums that are the same in any order.
PARTS = 1 << 36

_END, _START = mix(np.array([1, 2], np.uint64) << np.uint64(60))


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array: all lowest bytes first, then the next ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return values.dtype.str.encode() + len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    kind, size = np.dtype(data[:3].decode()), int.from_bytes(data[3:11], "little")
    planes = np.frombuffer(pa.decompress(data[11:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, -1).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def discounts(spectrum: np.ndarray) -> np.ndarray:
    """Good-Turing discount of each count 0 to RELIABLE + 1; spectrum[r]: n-grams seen r times.

    Counts of counts that give no discount between 0 and 1, as small corpora have them,
    fall back to absolute discounting for that count.
    """
    n = spectrum.astype(float)
    out = np.ones(RELIABLE + 2)
    fixed = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    rest = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    for r in range(1, RELIABLE + 1):
        turing = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0
        out[r] = turing if 0 < turing < 1 else (r - fixed) / r
    return out


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts packed by the batch: ids, lengths, and their tokens as places in a list of distinct tokens."""
    from pyspark import TaskContext

    part, done = TaskContext.get().partitionId(), 0
    held: list[tuple] = []

    def flush() -> pa.RecordBatch:
        nonlocal done
        ids, learn, lengths, hashes = (np.concatenate(x) for x in zip(*held, strict=True))
        words, tokens, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        # Frequent words come first, as small numbers that repeat take less room.
        common = np.argsort(-counts, kind="stable")
        tokens = np.argsort(common).astype(np.uint32)[tokens]
        held.clear()
        done += 1
        row = {"batch": (part << 32) + done, "learnt": int((learn & 1).sum())}
        row |= {"ids": pack(ids), "learn": pack(learn), "lengths": pack(lengths)}
        row |= {"words": pack(words[common]), "tokens": pack(tokens)}
        return pa.RecordBatch.from_pylist([row])

    size = 0
    for batch in batches:
        ids = np.asarray(batch.column(0).fill_null(0)).astype(np.int64)
        # 2: the id is NULL. 1: the model learns from the text.
        learn = np.asarray(batch.column(1)).astype(np.uint8) + 2 * np.asarray(batch.column(0).is_null()).astype(np.uint8)
        for first, counts, hashes in hashed_words(batch.column(2)):
            own = slice(first, first + len(counts))
            ends = np.cumsum(counts)
            held.append((ids[own], learn[own], counts + 1, np.insert(hashes, ends, _END)))
            size += len(hashes) + len(counts)
            if size >= BATCH_TOKENS:
                yield flush()
                size = 0
    if held:
        yield flush()


class _Batch:
    """A batch's tokens and their distinct n-grams, keyed by 64-bit hashes in ascending order."""

    def __init__(self, row, order: int):
        self.ids, self.learn, self.lengths = unpack(row["ids"]), unpack(row["learn"]), unpack(row["lengths"])
        words = unpack(row["words"])
        ascending = np.argsort(words)
        self.words, self.tokens = words[ascending], np.argsort(ascending).astype(np.uint32)[unpack(row["tokens"])]
        self.starts = np.cumsum(self.lengths) - self.lengths
        # For each order: the distinct n-grams, and which of them ends at each token.
        self.keys, self.places = [self.words], [self.tokens]
        # For each order from 2: a token with each n-gram, all contexts, and which of them precedes each token.
        self.first, self.contexts, self.before = [], [], []
        for n in range(2, order + 1):
            # The last context stands for a text's start.
            contexts = np.append(self.keys[-1], mix(_START + np.arange(n - 1, dtype=np.uint64))[-1])
            before = np.roll(self.places[-1], 1)
            before[self.starts] = len(contexts) - 1
            keys, first, place = np.unique(mix(mix(contexts)[before] + self.words[self.tokens]), return_index=True, return_inverse=True)
            for all_, own in zip((self.keys, self.places, self.first, self.contexts, self.before), (keys, place, first, contexts, before), strict=True):
                all_.append(own)
        self.learnt = np.repeat(self.learn & 1, self.lengths)

    def longest(self) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of the highest order, and twice how often texts to learn from hold each, plus 1 if another text does."""
        keys, places = self.keys[-1], self.places[-1]
        counts = np.bincount(places, self.learnt, len(keys)).astype(np.uint32)
        return keys, 2 * counts + (np.bincount(places, minlength=len(keys)) > counts).astype(np.uint32)


def _ranges(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, int, int]]:
    """Sorted keys cut at equal ranges of the hash space: (range, start, end) of those with keys."""
    cuts = [*np.searchsorted(keys, np.array([(k << 64) // ranges for k in range(ranges)], np.uint64)).tolist(), len(keys)]
    return ((k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b)


def _requests(ranges: int, order: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = _Batch(row, order).longest()
                rows = [
                    {"range": k, "batch": row["batch"], "order": order, "keys": pack_sorted(keys[a:b]), "counts": pack(counts[a:b])}
                    for k, a, b in _ranges(keys, ranges)
                ]
                yield pa.RecordBatch.from_pylist(rows)

    return run


def _totals(rows: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts of one range's n-grams, listed for each batch that asked for them.

    ``marks`` has 1 for each n-gram in one of the batches that hold it, plus 2 if a text that
    is not learnt from holds it: only such texts need its weight as a context. ``spectrum``
    has the numbers of n-grams by count and goes with the first row.
    """
    rows = rows.sort_values("batch", ignore_index=True)
    keys = [unpack_sorted(x) for x in rows["keys"]]
    counts = np.concatenate([unpack(x) for x in rows["counts"]])
    _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.bincount(place, counts >> 1, len(first)).astype(np.uint64)
    marks = (2 * (np.bincount(place, counts & 1, len(first)) > 0)).astype(np.uint8)[place]
    marks[first] += 1
    ends = np.cumsum([len(x) for x in keys])[:-1]
    seen = total[total > 0]
    spectrum = [*np.bincount(np.minimum(seen, RELIABLE + 2).astype(np.int64), minlength=RELIABLE + 3)[: RELIABLE + 2].tolist(), len(seen), int(seen.sum())]
    return pd.DataFrame(
        {
            "range": rows["range"],
            "batch": rows["batch"],
            "order": rows["order"],
            "counts": [pack(x) for x in np.split(total[place], ends)],
            "marks": [pack(x) for x in np.split(marks, ends)],
            "spectrum": [spectrum, *[None] * (len(rows) - 1)],
        }
    )


def _evaluate(spectra: dict[int, list[int]], starts: int, ranges: int):
    """What a batch's own counts tell: its texts' scores so far, and what they lack.

    Blobs of range -1: the texts. Blobs of the others: contexts with what the batch's own
    n-grams add to their backoff weights, and the contexts whose weights its texts still need.
    """
    discount = {order: discounts(np.array(x[: RELIABLE + 2])) for order, x in spectra.items()}
    types, train = spectra[1][RELIABLE + 2 :]
    # What discounting takes from seen tokens goes to the unknown ones.
    taken = sum((1 - discount[1][r]) * r * spectra[1][r] for r in range(1, RELIABLE + 1))
    unknown = max(taken, RESERVE) / (train + RESERVE * (taken < RESERVE)) if train else 1.0

    def reduced(order: int, counts: np.ndarray) -> np.ndarray:
        return counts * discount[order][np.minimum(counts, RELIABLE + 1).astype(np.int64)]

    def run(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        b, batch = _Batch(own.iloc[0], len(spectra)), own["batch"].iloc[0]
        answers = answers.sort_values("range")
        counts, marks = (
            {order: np.concatenate([unpack(x) for x in part[name]]) for order, part in answers.groupby("order")}
            for name in ("counts", "marks")
        )
        single = counts[1].astype(float)
        # Of each n-gram that was seen: the chance of its last word after the others.
        chance = np.where(single > 0, reduced(1, single) / (train + RESERVE * (taken < RESERVE)), unknown)
        value = np.log10(chance)[b.tokens]
        text, rows = np.repeat(np.arange(len(b.ids)), b.lengths), []
        for n, (place, first, names, before) in enumerate(zip(b.places[1:], b.first, b.contexts, b.before, strict=True), 2):
            count, named, context = counts[n].astype(float), np.append(counts[n - 1].astype(float), starts), before[first]
            # An n-gram that was seen has a shorter one that was seen too.
            shorter, seen = chance[b.places[n - 2][first]], count > 0
            chance = np.where(seen, reduced(n, count) / (named[context] + RESERVE), 1)
            value = np.where(seen[place], np.log10(chance)[place], value)

            # Every n-gram of the corpus counts for its context's weight in the one batch that owns it.
            owned = seen & (marks[n] & 1 > 0)
            freed, lower = (np.bincount(context[owned], x[owned], len(names)) for x in (count - reduced(n, count), shorter))
            given = np.argsort(names)
            given = given[((lower > 0) & np.append(marks[n - 1] > 1, True))[given]]
            # A context that was never seen has weight 1.
            lack = np.flatnonzero(~seen[place] & (named[before] > 0))
            lack = lack[np.argsort(names[before[lack]], kind="stable")]
            for kind, keys, columns in (
                (0, names[given], [np.rint(x[given] * PARTS).astype(np.uint64) for x in (freed, lower)]),
                (1, names[before[lack]], (text[lack].astype(np.uint32), named[before[lack]])),
            ):
                for k, i, j in _ranges(keys, ranges):
                    rows.append({"range": k, "kind": kind, "blobs": [pack_sorted(keys[i:j]), *(pack(x[i:j]) for x in columns)]})
        known = (single > 0)[b.tokens].astype(np.int64)
        base = np.log10((single + 1) / (train + types + 1))
        sums = [np.add.reduceat(x, b.starts) for x in (known, base[b.tokens], value)]
        rows.append({"range": -1, "blobs": [pack(x) for x in (b.ids, b.learn, b.lengths, *sums)]})
        return pd.DataFrame(rows, columns=["range", "kind", "blobs"]).assign(batch=batch).fillna({"kind": 0})

    return run


def _backoff(unknown: float):
    """Log backoff weights that texts lack, from all that the corpus adds to one range's contexts."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        given, asked = rows[rows["kind"] == 0]["blobs"], rows[rows["kind"] == 1]
        keys, place = np.unique(np.concatenate([unpack_sorted(x[0]) for x in given]), return_inverse=True) if len(given) else (np.empty(0, np.uint64), [])
        freed, lower = (np.bincount(place, np.concatenate([unpack(x[i]) for x in given]), len(keys)) / PARTS if len(given) else None for i in (1, 2))
        out = []
        for batch, blobs in zip(asked["batch"], asked["blobs"], strict=True):
            at = np.searchsorted(keys, unpack_sorted(blobs[0]))
            # Every occurrence of a context is followed by a token, so only discounts leave mass.
            left = (freed[at] + RESERVE) / (unpack(blobs[2]) + RESERVE)
            weight = np.log10(left / np.maximum(1 - lower[at], unknown))
            texts, which = np.unique(unpack(blobs[1]), return_inverse=True)
            out.append((batch, [pack(texts), pack(np.bincount(which, weight))]))
        return pd.DataFrame(out, columns=["batch", "blobs"])

    return run


def _finish(train: int):
    def run(texts: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
        ids, learn, lengths, known, base, score = map(unpack, texts["blobs"].iloc[0])
        for places, add in weights["blobs"]:
            score[unpack(places)] += unpack(add)
        out = {"id": pd.array(ids, "Int64"), "learnt": (learn & 1) > 0, "n_tokens": lengths, "n_known": known}
        out = pd.DataFrame(out | {"train_tokens": train, "base_score": base, "score": score})
        out.loc[learn > 1, "id"] = pd.NA
        return out

    return run


def score_texts(docs: DataFrame, learn, doc_id: str = "doc_id", text: str = "text", order: int = 3) -> DataFrame:
    """Learn the model from the rows where ``learn`` (a Column) is true, and score every row.

    A token's probability depends on the ``order`` - 1 tokens before it.
    Tokens are the words of the text with A to Z in lower case, then one end. Columns: the
    id, learnt, n_tokens, n_known (tokens that training saw), train_tokens, base_score
    (log10-probability under add-one unigrams) and score (under the Katz model).
    A NULL or empty text is scored as its end alone. A NULL ``learn`` counts as false.
    Repeated rows and rows that share an id each count and give a row. Without rows to
    learn from, every token is unknown and scores 0. Other columns are ignored.
    """
    rows = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).cast("string").alias("text")
    )
    blobs = "ids binary, learn binary, lengths binary, words binary, tokens binary"
    stages = StageTables(docs.sparkSession)
    batches = stages.cut("batches", rows.mapInArrow(_batches, f"batch long, learnt long, {blobs}"))
    n, starts = batches.agg(F.count("*"), F.coalesce(F.sum("learnt"), F.lit(0))).first()
    # As many ranges as batches: a range holds about as many n-grams as a batch, at any size.
    ranges = max(1, n)

    # One order after another, so that the disks hold the n-grams of one order at a time.
    kind = "range long, batch long, order long, counts binary, marks binary, spectrum array<long>"
    tables = {}
    for n in range(1, order + 1):
        asked = batches.mapInArrow(_requests(ranges, n), "range long, batch long, order long, keys binary, counts binary")
        tables[f"counts-{n}"] = stages.cut(f"counts-{n}", asked.groupBy("range").applyInPandas(_totals, kind))
    counts = reduce(DataFrame.union, tables.values())
    places = [F.coalesce(F.sum(F.col("spectrum")[i]), F.lit(0)) for i in range(RELIABLE + 4)]
    spectra = {n: [0] * (RELIABLE + 4) for n in range(1, order + 1)}
    spectra |= {r[0]: list(r[1:]) for r in counts.groupBy("order").agg(*places).collect()}

    evaluate = _evaluate(spectra, starts, ranges)
    kind, parts = "batch long, range long, kind long, blobs array<binary>", []
    for i in range(SLICES):
        own = F.pmod(F.xxhash64("batch"), F.lit(SLICES)) == i
        met = batches.filter(own).groupBy("batch").cogroup(counts.filter(own).groupBy("batch"))
        parts.append(stages.cut(f"partly-{i}", met.applyInPandas(evaluate, kind)))
    partly = reduce(DataFrame.union, parts)
    stages.drop("batches", *tables)
    least = 0.5 / max(spectra[1][-1], 1)
    weights = partly.filter("range >= 0").groupBy("range").applyInPandas(_backoff(least), "batch long, blobs array<binary>")
    kind = "id long, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    texts = partly.filter("range < 0").groupBy("batch").cogroup(weights.groupBy("batch"))
    return texts.applyInPandas(_finish(spectra[1][-1]), kind).withColumnRenamed("id", doc_id)
