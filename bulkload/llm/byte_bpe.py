"""Byte-level BPE: encode texts to ids with character offsets, and decode ids to bytes and text.

The vocabulary is a file of ranks (a line for each token: its bytes in base64, a space,
its id). The tokenizers library runs it over a mapping of the 256 byte values to
printable characters; decoding goes back by the table of each id's bytes, so that
characters split over several tokens come back whole.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from bulkload.llm.pieces import Pieces, kept

#: Words with the space before them, numbers, other signs and white space: tokens stay inside one match.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of one Arrow batch that are returned together.
SLICE = 500


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, ...]:
    """The two tokens that merge into this one: what the merges of lower rank make of its bytes."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min((ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return tuple(parts)


def build_tokenizer(ranks: dict[bytes, int], pattern: str = PATTERN) -> Tokenizer:
    """A tokenizer of the tokenizers library without special tokens that follows the ranks."""
    characters = byte_characters()
    spell = lambda token: "".join(characters[b] for b in token)
    merges = [_halves(token, ranks) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    tokenizer = Tokenizer(
        models.BPE({spell(t): i for t, i in ranks.items()}, [tuple(map(spell, m)) for m in merges if len(m) == 2], ignore_merges=True)
    )
    split = pre_tokenizers.Split(Regex(pattern), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


_risky = re.compile(r"\s \s|\s $").search


def cut_at_spaces(text: str) -> tuple[str, list[str]] | None:
    """Cut before single spaces. Inside longer white space a cut could part a token."""
    if _risky(text):
        return None
    first, *others = text.split(" ")
    return first, others


class ByteTable:
    """Bytes of each id, and what follows from them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def starts(self, ids: bytes, text: bytes) -> np.ndarray:
        """Place in the text of the character that holds each token's first byte."""
        ends = np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])
        begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
        return (np.cumsum(begins, dtype=np.int32) - 1)[np.concatenate(([0], ends[:-1]))[: len(ends)]]

    def characters(self, ids: bytes) -> list[str]:
        """Text that each token completes: a split character goes whole to its last token.

        Bytes that are no UTF-8 come as U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        out = [decoder.decode(self.tokens[i]) for i in np.frombuffer(ids, "<u4").tolist()]
        if rest := decoder.decode(b"", True):
            out[-1] += rest
        return out


#: A further column made from encoded batches: its name, type and function.
Further = tuple[str, T.DataType, Callable[[pa.RecordBatch], pa.Array]]


def encode(
    docs: DataFrame, ranks: dict[bytes, int], keep: tuple[str, ...] = ("doc_id",), text: str = "text", further: Further | None = None
) -> DataFrame:
    """Encode whole texts: the columns to keep, ids and starts, both as little-endian 32-bit integers.

    ``starts`` has each token's place in the text, in characters; a token that begins
    inside a character counts as starting with it. NULL texts count as empty and have no
    ids. Strings such as end-of-text marks are ordinary text. Rows come back as they are,
    repeated ones too; columns not named in ``keep`` are dropped. ``further`` is computed
    in the same Python process; a second function over the result would start another
    one beside it, and each would come to hold a tokenizer.
    """

    tokenizer, table = build_tokenizer(ranks).to_str(), ByteTable(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = kept(tokenizer, lambda: Pieces(Tokenizer.from_str(tokenizer), cut_at_spaces, " ", "\n"))
        for batch in batches:
            for i in range(0, len(batch), SLICE):
                part = batch.slice(i, SLICE)
                texts = part.column(len(keep)).to_pylist()
                ids = list(pieces.encode(texts))
                starts = [table.starts(x, t.encode()).tobytes() for x, t in zip(ids, texts, strict=True)]
                columns = [*part.columns[: len(keep)], pa.array(ids, pa.binary()), pa.array(starts, pa.binary())]
                encoded = pa.RecordBatch.from_arrays(columns, names=[*keep, "ids", "starts"])
                more = [further[2](encoded)] if further else []
                yield pa.RecordBatch.from_arrays([*columns, *more], names=schema.names)

    rows = docs.select(*keep, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("its text"))
    made = [("ids", T.BinaryType()), ("starts", T.BinaryType()), *([further[:2]] if further else [])]
    schema = T.StructType([*rows.schema.fields[:-1], *(T.StructField(*field) for field in made)])
    return rows.mapInArrow(run, schema)


def decoding(ranks: dict[bytes, int]) -> Further:
    """The column ``decoded`` for ``encode``: the bytes that the ids of each text stand for."""
    table = ByteTable(ranks)
    return "decoded", T.BinaryType(), lambda batch: pa.array(map(table.decode, batch.column("ids").to_pylist()), pa.binary())


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes that the column ``ids`` stands for.

    NULL ids decode to no bytes. An id that the table lacks is an error.
    """

    table = ByteTable(ranks)

    @F.pandas_udf("binary")
    def to_bytes(column: pd.Series) -> pd.Series:
        return column.map(lambda x: table.decode(x or b""))

    return encoded.withColumn("decoded", to_bytes(ids))
