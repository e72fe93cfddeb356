"""Statistics of a text that tell prose from junk, as Spark expressions without Python."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkload.llm.words import WORD

#: Words of a run that counts as repeated when the text holds it twice.
RUN = 5


def _only(text: Column, characters: str) -> Column:
    """Number of characters of a set, given as in a regular expression."""
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _covered(sorted_runs: Column) -> Column:
    """Words covered by runs that occur twice or more, from (hash, place) in order."""
    again = lambda run, i: (run["run"] == F.get(sorted_runs, i - 1)["run"]) | (run["run"] == F.get(sorted_runs, i + 1)["run"])
    places = F.array_sort(F.transform(F.filter(sorted_runs, again), lambda run: run["at"]))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    add = lambda sofar, at: F.struct(
        (sofar["words"] + at + RUN - F.greatest(sofar["end"], at)).alias("words"), (at + RUN).alias("end")
    )
    return F.aggregate(places, start, add, lambda all_: all_["words"])


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its statistics; the other columns stay.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``), n_capitals (A to
    Z), n_calls (of ``!?``), n_lines (those with a word), n_dup_lines (equal to an earlier
    one) and n_repeat_words (in runs of five words that the text holds twice or more, the
    first included). A NULL or empty text has 0 of each.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = docs.select(*others, whole.alias("its text")).select(
        *others,
        F.char_length(F.regexp_replace("its text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        _only(F.col("its text"), r"#*$%&|<>").alias("n_symbols"),
        _only(F.col("its text"), "A-Z").alias("n_capitals"),
        _only(F.col("its text"), "!?").alias("n_calls"),
        F.filter(F.split("its text", "\n", -1), lambda line: line.rlike(WORD)).alias("its lines"),
        F.transform(F.regexp_extract_all("its text", F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("its words"),
    )
    counts = [F.col(c) for c in ("word_chars", "n_symbols", "n_capitals", "n_calls")]
    run = lambda _, i: F.xxhash64(*(F.get("its words", i + k) for k in range(RUN)))
    runs = words.select(
        *others,
        F.size("its words").cast("long").alias("n_words"),
        *counts,
        F.size("its lines").cast("long").alias("n_lines"),
        (F.size("its lines") - F.size(F.array_distinct("its lines"))).cast("long").alias("n_dup_lines"),
        F.slice(F.transform("its words", run), 1, F.greatest(F.size("its words") - (RUN - 1), F.lit(0))).alias("its runs"),
    )
    known = [F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_capitals", "n_calls", "n_lines", "n_dup_lines")]
    placed = F.array_sort(F.transform("its runs", lambda r, i: F.struct(r.alias("run"), i.alias("at"))))
    # Most texts repeat no run, which a set of the runs tells without sorting them.
    repeats = F.size(F.array_distinct("its runs")) < F.size("its runs")
    ordered = runs.select(*others, *known, F.when(repeats, placed).alias("its runs"))
    return ordered.select(*others, *known, F.coalesce(_covered(F.col("its runs")), F.lit(0)).alias("n_repeat_words"))


def shares() -> dict[str, Column]:
    """Size-free measures over these statistics; each is 0 for an empty text."""
    over = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    return {
        "symbol_share": over("n_symbols", "word_chars"),
        "capital_share": over("n_capitals", "word_chars"),
        "call_share": over("n_calls", "word_chars"),
        "dup_line_share": over("n_dup_lines", "n_lines"),
        "repeat_share": over("n_repeat_words", "n_words"),
        "word_length": over("word_chars", "n_words"),
        "line_words": over("n_words", "n_lines"),
        "log_words": F.log1p("n_words"),
    }
