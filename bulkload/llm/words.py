"""Words of a text, as Spark expressions and as 64-bit hashes of whole Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Lower-casing here changes the letters A to Z only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Bytes of text that are hashed at once; a longer text is hashed alone.
CHUNK = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_fold = np.arange(256, dtype=np.uint8)
_fold[65:91] += 32
_space = np.isin(np.arange(256), list(SPACES.encode()))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def row_key(doc_id: str, text: str) -> Column:
    """A number for a row's id and text, the same whenever the row is read, also if the id is NULL or shared."""
    return F.xxhash64(F.col(doc_id).cast("long"), F.col(text).cast("string"))


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection on 64-bit integers that spreads every input bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in UTF-8 bytes that begin and end outside a word.

    Every byte is mixed with its place in the word before the sum is taken. (A sum of powers
    modulo 2^64 would give some long words of two letters one hash, whatever its base.)
    """
    space = _space[data]
    first = ~space & np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(np.concatenate(([0], starts)), np.diff(starts, prepend=0, append=len(data)))
    values = mix((place.astype(np.uint64) << np.uint64(8) | _fold[data]) * np.uint64(_BASE))
    values[space] = 0
    return starts, mix(np.add.reduceat(values, starts))


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of consecutive texts: (first text, word counts, hashes of all their words).

    ``texts`` is an Arrow string array; NULL counts as empty. Equal words have equal
    hashes; different words share one with a probability of about 2^-64.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw and raw.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        cuts = offsets[first : last + 1] - offsets[first]
        # One space after every text, so that no word runs on into the next.
        padded = np.full(int(cuts[-1]) + last - first, 32, np.uint8)
        shift = np.repeat(np.arange(last - first), np.diff(cuts))
        padded[np.arange(int(cuts[-1])) + shift] = data[offsets[first] : offsets[last]]
        starts, hashes = _hash(padded)
        bounds = np.searchsorted(starts, cuts + np.arange(last - first + 1))
        yield first, np.diff(bounds), hashes
        first = last


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; of all words if there are fewer; none without words."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        out = mix(out * np.uint64(_BASE) + words[k : k + n] + np.uint64(k + 1))
    return out
