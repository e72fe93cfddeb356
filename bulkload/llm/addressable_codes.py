"""Token ids on disk as directly addressable codes.

An id is split into chunks of eight bits. The lowest chunks of all ids lie together, a
bitmap tells which ids go on, and their next chunks lie together on the next level. A
directory of ones before each block of the bitmap gives an id's place there, so any
token is read from its chunks alone, without decoding those around it.

A stored corpus is a folder with two Parquet tables. ``segments`` holds the codes of
consecutive whole documents with their ids and lengths; ``directory`` holds the position
of each segment's first token in the corpus. Documents lie in ascending order of id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bulkload.llm.pieces import Pieces, kept

#: Tokens after which a segment ends. A longer document is a segment of its own.
SEGMENT_TOKENS = 1 << 20
#: Bits of a bitmap that share one entry of its directory.
BLOCK = 512


class Codes:
    """A sequence of unsigned 32-bit integers in at most four levels of chunks."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def of(cls, ids: np.ndarray) -> Codes:
        levels, rest = [], np.asarray(ids, np.uint32)
        while len(rest) or not levels:
            more = rest > 255
            bitmap = np.packbits(np.pad(more, (0, -len(more) % BLOCK)), bitorder="little")
            ones = np.bitwise_count(bitmap).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
            levels.append(((rest & 255).astype(np.uint8), bitmap, (np.cumsum(ones) - ones).astype("<u4")))
            rest = rest[more] >> 8
        return cls(levels)

    def to_bytes(self) -> bytes:
        head = np.array([len(self.levels), *(len(chunks) for chunks, _, _ in self.levels)], "<u4")
        return head.tobytes() + b"".join(part.tobytes() for level in self.levels for part in level)

    @classmethod
    def from_bytes(cls, data: bytes) -> Codes:
        count = int(np.frombuffer(data, "<u4", 1)[0])
        at, levels = 4 + 4 * count, []
        for n in np.frombuffer(data, "<u4", count, 4).tolist():
            blocks = -(-n // BLOCK)
            chunks = np.frombuffer(data, np.uint8, n, at)
            bitmap = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + n)
            at += n + len(bitmap)
            levels.append((chunks, bitmap, np.frombuffer(data, "<u4", blocks, at)))
            at += 4 * blocks
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for depth, (chunks, bitmap, before) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * depth
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            block = i // BLOCK
            bits = np.unpackbits(bitmap[block * BLOCK // 8 : (i >> 3) + 1], bitorder="little")
            i = int(before[block]) + int(bits[: i - block * BLOCK].sum())
        return value

    def all(self) -> np.ndarray:
        out = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            own = chunks.astype(np.uint32)
            own[np.flatnonzero(np.unpackbits(bitmap, count=len(chunks), bitorder="little"))] |= out << np.uint32(8)
            out = own
        return out


def _cut(text: str) -> tuple[str, list[str]]:
    return "", text.replace("\n", " ").split(" ")


def word_encoder(tokenizer: str) -> Callable[[], Pieces]:
    """Encoder for a tokenizer (its JSON) that drops white space and knows the word ``|``."""
    return lambda: kept(tokenizer, lambda: Pieces(Tokenizer.from_str(tokenizer), _cut, "", " | "))


def _segments(encoder: Callable[[], Pieces], end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encode, made = TaskContext.get().partitionId(), encoder().encode, 0
        ids, texts = [], []

        def segment() -> pa.RecordBatch:
            nonlocal made
            made += 1
            data = b"".join(texts)
            row = {"part": part, "segment": made, "n_tokens": len(data) // 4, "ids": list(ids), "lengths": [len(x) // 4 for x in texts]}
            row["codes"] = Codes.of(np.frombuffer(data, "<u4")).to_bytes()
            ids.clear()
            texts.clear()
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_pylist([row], pa.schema(list(zip(row, kinds, strict=True))))

        size = 0
        for batch in batches:
            for doc, own in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist()), strict=True):
                if texts and size + len(own) // 4 + 1 > SEGMENT_TOKENS:
                    yield segment()
                    size = 0
                ids.append(doc)
                texts.append(own + end)
                size += len(own) // 4 + 1
        if texts:
            yield segment()

    return run


def write_corpus(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts, end each with ``end_id`` and store them under ``path``.

    ``tokenizer`` is the JSON of a tokenizer of the tokenizers library. NULL texts count
    as empty and have their end alone. Rows without an id come first; rows that share an
    id lie next to each other in order of their texts. Other columns are not stored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    kind = "part long, segment long, n_tokens long, ids array<long>, lengths array<long>, codes binary"
    ordered.mapInArrow(_segments(word_encoder(tokenizer), end_id), kind).write.parquet(f"{path}/segments")

    sizes = docs.sparkSession.read.schema(kind).parquet(f"{path}/segments").select("part", "segment", "n_tokens")
    # One row for each task that wrote, so that this order needs no distribution.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("all"))
    before = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    sizes.withColumn("within", within).join(before, "part").select(
        "part", "segment", (F.col("before") + F.col("within")).alias("start"), "n_tokens"
    ).write.parquet(f"{path}/directory")


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Stored segments with ``start``, the position of their first token in the corpus."""
    kind = "part long, segment long, ids array<long>, lengths array<long>, codes binary"
    directory = spark.read.schema("part long, segment long, start long, n_tokens long").parquet(f"{path}/directory")
    return spark.read.schema(kind).parquet(f"{path}/segments").join(directory, ["part", "segment"])


def read_tokens(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """Ids of single tokens by their position in the corpus: columns position and token.

    ``positions`` has one column of positions; those outside the corpus give no row.
    """

    @F.pandas_udf("long")
    def pick(codes: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([Codes.from_bytes(c)[p] for c, p in zip(codes, places, strict=True)])

    wanted = positions.toDF("position")
    own = (F.col("position") >= F.col("start")) & (F.col("position") < F.col("start") + F.col("n_tokens"))
    found = wanted.join(read_segments(spark, path), own)
    return found.select("position", pick("codes", F.col("position") - F.col("start")).alias("token"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents: id, start (position of the first token), n_tokens, ids (little-endian 32-bit)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Codes.from_bytes(row["codes"]).all().astype("<u4")
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                own = [x.tobytes() for x in np.split(ids, ends[:-1])]
                columns = [pa.array(row["ids"], pa.int64()), pa.array(row["start"] + ends - row["lengths"]), pa.array(row["lengths"], pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(own, pa.binary())], names=["id", "start", "n_tokens", "ids"])

    stored = read_segments(spark, path).select("ids", "lengths", "start", "codes")
    return stored.mapInArrow(run, "id long, start long, n_tokens long, ids binary")
