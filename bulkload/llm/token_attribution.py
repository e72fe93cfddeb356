"""Token counts of documents' sections from one encoding of the whole document.

Encoding a section alone gives other tokens at its borders than encoding the document.
Here the document is encoded once; its tokens' character spans are then joined to the
sections' spans, and a token that crosses a border is allocated by an explicit rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkload.llm.byte_bpe import encode

#: A token that crosses a border counts for the section with ``most`` of its characters,
#: the earlier one of equals, or for the section where it starts (``first``).
RULES = ("most", "first")


def lines(text: Column) -> Column:
    """A text's lines, each with the line feed that ends it."""
    return F.split(text, r"(?<=\n)")


def allocate(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens of each section and the number of tokens over a border.

    Tokens and sections are half-open spans in characters; section i lies between
    ``borders[i]`` and ``borders[i + 1]``. Empty sections get no tokens.
    """
    own = np.searchsorted(borders, starts, "right") - 1
    last = np.maximum(np.searchsorted(borders, ends, "left") - 1, own)
    crossing = np.flatnonzero(last > own)
    if rule == "most":
        for i in crossing.tolist():
            cuts = np.clip(borders[own[i] : last[i] + 2], starts[i], ends[i])
            own[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(own, minlength=len(borders) - 1), len(crossing)


def count_tokens(
    docs: DataFrame, ranks: dict[bytes, int], sections: Column, doc_id: str = "doc_id", rule: str = "most"
) -> DataFrame:
    """Tokens of every document and of its sections: id, n_tokens, section_tokens, n_crossing.

    ``sections`` is an array of strings, such as a document's lines or its fields, which
    one after the other make up the whole text; ``section_tokens`` has their counts in the
    same order and adds up to ``n_tokens``. NULL sections count as empty, and a NULL array
    as a document without sections or tokens. A character split over several tokens
    belongs to each of them. Rows come back as they are, repeated ones too; other columns
    are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def attribute(batch: pa.RecordBatch) -> pa.Array:
        counts, crossings = [], []
        for own, sizes in zip(batch.column("starts").to_pylist(), batch.column("lengths").to_pylist(), strict=True):
            borders = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
            begin = np.frombuffer(own, "<i4").astype(np.int64)
            # A token reaches to the next one's start, or holds a part of the same character.
            end = np.maximum(np.append(begin[1:], borders[-1]), begin + 1) if len(begin) else begin
            tokens, crossing = allocate(begin, end, borders, rule)
            counts.append(tokens)
            crossings.append(crossing)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.list_(pa.int64())), pa.array(crossings, pa.int64())], names=["section_tokens", "n_crossing"]
        )

    parts = F.coalesce(sections, F.array().cast("array<string>"))
    texts = docs.select(F.col(doc_id), F.transform(parts, lambda s: F.coalesce(s, F.lit(""))).alias("parts")).select(
        doc_id, F.transform("parts", F.char_length).alias("lengths"), F.array_join("parts", "").alias("text")
    )
    kind = T.StructType([T.StructField("section_tokens", T.ArrayType(T.LongType())), T.StructField("n_crossing", T.LongType())])
    return encode(texts, ranks, (doc_id, "lengths"), further=("own", kind, attribute)).select(
        doc_id, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "own.section_tokens", "own.n_crossing"
    )
