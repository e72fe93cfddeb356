"""The operators applied to a folder's tables, whole, with the settings meant for production.

Every job takes (spark, dir) and returns one row for each document or conversation.
Tokenizer files are read from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names, on the driver; executors need none.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkload.llm import (
    addressable_codes,
    byte_bpe,
    chat_format,
    exact_dedup,
    katz,
    lexical_search,
    parity_join,
    risk_thresholds,
    rule_ensemble,
    simhash_blocks,
    source_mix,
    text_statistics,
    token_alignment,
    token_attribution,
)
from bulkload.llm.words import row_key
from bulkload.session import cut_lineage, new_run_dir

#: Statistics that the quality classifier may use.
FEATURES = ["symbol_share", "capital_share", "call_share", "dup_line_share", "repeat_share", "word_length", "line_words", "log_words"]
#: Measures that the quality rules put a cutoff on.
MEASURES = ["symbol_share", "capital_share", "dup_line_share"]
#: A text is good if its quality score is at least this.
GOOD = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Documents whose fold is 2 are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One quality label a document; of several labels the lower one counts."""
    return _table(spark, folder, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(F.min("quality").alias("label"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10-probability of every document under a Katz model of six sevenths of them."""
    scored = katz.score_texts(_table(spark, folder, "documents"), ~_fold(7))
    return scored.withColumn("held_out", ~F.col("learnt")).drop("learnt")


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, row (its key), held_out, score and predicted of every row, learning from labels that are not held out."""
    measured = text_statistics.add_statistics(docs.select("doc_id", row_key("doc_id", "text").alias("row"), "text"))
    rows = cut_lineage(measured.select("doc_id", "row", _fold(4).alias("held_out"), *(c.alias(n) for n, c in text_statistics.shares().items())))
    known = rows.filter(~F.col("held_out")).join(labels, F.col("doc_id") == F.col("labelled"))
    score = rule_ensemble.fit(known, FEATURES).score()
    return rows.select("doc_id", "row", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by sparse rules over its statistics."""
    return classify(_table(spark, folder, "documents"), read_labels(spark, folder)).drop("row")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the classifier rejects; others with the same id stay."""
    bad = classify(docs, labels).filter("predicted = 0").select(F.col("row").alias("quality: bad")).distinct()
    return docs.join(bad, row_key("doc_id", "text") == F.col("quality: bad"), "left_anti")


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents fixed rules and risk-controlled cutoffs for each language keep."""
    docs = _table(spark, folder, "documents").select("doc_id", F.col("lang").alias("stratum"), "text")
    counted = text_statistics.add_statistics(docs)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measures = [text_statistics.shares()[m].alias(m) for m in MEASURES]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = cut_lineage(counted.select("doc_id", "stratum", *counts, failed.alias("base_failed"), *measures))
    # Texts that the fixed rules reject are no evidence for the cutoffs.
    judged = rows.filter(~F.col("base_failed")).join(read_labels(spark, folder), F.col("doc_id") == F.col("labelled"), "left")
    cutoffs = risk_thresholds.select_cutoffs(judged.withColumn("good", F.col("label") == 1), MEASURES)
    verdict = risk_thresholds.apply_cutoffs(rows, cutoffs, MEASURES)
    return verdict.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & F.col("passes")).alias("kept"))


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under a Jaccard similarity of 0.85 on four-word shingles."""
    return parity_join.near_duplicates(_table(spark, folder, "documents"), words=4, percent=85)


def store_token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as addressable token ids and describe each as read back from the files."""
    with open(_tokenizer_file("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_run_dir(spark, "token-ids")
    addressable_codes.write_corpus(_table(spark, folder, "documents"), path, tokenizer, end_id=1)
    stored = addressable_codes.read_documents(spark, path)
    return stored.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return source_mix.mix(_table(spark, folder, "documents")).drop("lot")


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each group of equal texts."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def count_line_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines, from one encoding of the whole text."""
    ranks = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return token_attribution.count_tokens(_table(spark, folder, "documents"), ranks, token_attribution.lines(F.col("text")))


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, n_tokens and digests of the ids and of the bytes that they decode to.

    ``keep`` may name ``ids``, little-endian unsigned 32-bit integers, to have them too.
    """
    ranks = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    decoded = byte_bpe.encode(docs, ranks, further=byte_bpe.decoding(ranks))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *keep,
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every document, checked by decoding them."""
    return encode_and_decode(_table(spark, folder, "documents"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each by what can be read back from the formatted text."""
    chats = chat_format.format_conversations(turns)
    read = chats.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.loss_text(F.col("segments")).alias("learnt"), "valid")
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def link_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the component that close fingerprints form."""
    return simhash_blocks.near_duplicates(_table(spark, folder, "documents"))


def align_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer cover each other in every text."""
    with open(_tokenizer_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as file:
        first = file.read()
    with open(_tokenizer_file("piece_bpe_32k.model", tokenizer_dir), "rb") as file:
        second = file.read()
    aligned = token_alignment.align(docs, first, second)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.count_pairs(aligned.withColumn("groups_sha256", digest).drop("groups"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of two tokenizers over all documents."""
    return align_documents(_table(spark, folder, "documents"))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    best = lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)
    return best.select("item_id", "rank", "doc_id", "score")
