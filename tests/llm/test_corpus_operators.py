"""Corpus operators against plain Python versions, on small rows made up for the tests.

The rows hold NULLs in every column, empty and long texts, repeated rows, ids that
several rows share, and extra columns whose names the operators use inside.
"""

import functools
import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bulkload.llm import (
    addressable_codes,
    byte_bpe,
    chat_format,
    exact_dedup,
    jobs,
    katz,
    parity_join,
    risk_thresholds,
    rule_ensemble,
    source_mix,
    text_statistics,
    token_attribution,
    words,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id long, node string, size string, batch string"
FILES = os.environ["TOKENIZER_DIR"]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def bag(rows):
    return Counter(map(tuple, rows))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["The", "É", "日本", "a,b", "it's", "x́"]
    base = [" ".join(draw.choices(words, k=n)) for n in (3, 12, 40, 90, 200, 3000)]
    near = [t.replace(" ", "\n", 2) + " end" for t in base[2:]]
    return [*base, *near, base[1].upper(), base[3], "", " \n ", None, "a  b \n\n c ", "word " * 30, base[4] + " <|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, 0, "x", None, "y") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (4, "another text of id four", None, 1, None, None, None), (None, texts[2], "s1", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, nothing):
    got = parity_join.near_duplicates(docs, words=4, percent=85).collect()
    rows = [(r.doc_id, WORDS.findall(lower(r.text))) for r in docs.collect()]
    sets = [(i, {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()) for i, w in rows]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = sets[a][1] & sets[b][1]
        if both and 100 * len(both) >= 85 * len(sets[a][1] | sets[b][1]):
            group = [group[a] if g == group[b] else g for g in group]
    least = defaultdict(list)
    for g, (i, _) in zip(group, sets, strict=True):
        least[g].append(math.inf if i is None else i)
    want = [(i, len(s), None if min(least[g]) == math.inf else min(least[g])) for g, (i, s) in zip(group, sets, strict=True)]
    assert bag(got) == bag(want)
    assert parity_join.near_duplicates(nothing).count() == 0


def test_near_copies_are_found_by_row_not_by_id(spark):
    long, other = (" ".join(f"{c}{i}" for i in range(80)) for c in "ab")
    rows = [(1, long), (1, other), (2, long + " end"), (3, other + " end"), (None, long + " fin"), (None, "c " + other), (None, "on its own"), (1, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert bag(r[::2] for r in parity_join.near_duplicates(frame).collect()) == bag([(1, 1)] * 3 + [(2, 1), (3, 1), (None, 1), (None, 1), (None, None)])
    assert bag(parity_join.drop_near_copies(frame).collect()) == bag([rows[0], rows[1], rows[6], rows[7]])
    unnamed = frame.withColumn("doc_id", F.lit(None).cast("long"))
    assert parity_join.drop_near_copies(unnamed).count() == 4


def test_every_linked_pair_shares_a_key_that_stays():
    draw, bands = np.random.default_rng(1), parity_join.Bands(80)
    for size in [7, 12, 30, 90, 400, 2500] * 5:
        common = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        extra = draw.integers(0, 1 << 63, size // 4, dtype=np.uint64)
        a, b = np.unique(common), np.unique(np.concatenate((common, extra)))
        kept = []
        for one in (a, b):
            kept.append({j: (left, set(keys.tolist())) for j, left, keys in parity_join.cell_keys(one, bands)})
        spared = [len(kept[0][j][1] & kept[1][j][1]) - max(kept[0][j][0], kept[1][j][0]) for j in kept[0].keys() & kept[1].keys()]
        assert max(spared) > 0


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_katz_sums_to_one_and_equals_a_plain_model(docs, nothing, monkeypatch, order):
    monkeypatch.setattr(katz, "BATCH_TOKENS", 300)
    got = katz.score_texts(docs, F.col("doc_id") % 4 != 1, order=order).collect()
    rows = [(r.doc_id, r.doc_id is not None and r.doc_id % 4 != 1, [*WORDS.findall(lower(r.text)), "</s>"]) for r in docs.collect()]
    before = lambda words, i, n: tuple((["<s>"] * n + words)[i : i + n])
    seen = [Counter((*before(words, i, n), w) for _, learn, words in rows if learn for i, w in enumerate(words)) for n in range(order)]
    one = Counter({w: c for (w,), c in seen[0].items()})
    total, starts = sum(one.values()), sum(learn for _, learn, _ in rows)
    cut = [katz.discounts(np.array([0, *(list(c.values()).count(r) for r in range(1, 7))])) for c in seen]
    reduced = lambda k, c: cut[k][min(c, 6)] * c
    unknown = 1 - sum(reduced(0, c) for c in one.values()) / total
    after = defaultdict(list)
    for grams in seen[1:]:
        for gram in grams:
            after[gram[:-1]].append(gram[-1])

    def chance(h, w):
        if not h:
            return reduced(0, one[w]) / total if one[w] else unknown
        c = seen[len(h)][(*h, w)]
        return reduced(len(h), c) / (context(h) + katz.RESERVE) if c else weight(h) * chance(h[1:], w)

    context = lambda h: starts if set(h) == {"<s>"} else seen[len(h) - 1][h]

    @functools.cache
    def weight(h):
        return (1 - sum(chance(h, w) for w in after[h])) / (1 - sum(chance(h[1:], w) for w in after[h])) if h in after else 1

    for h in (before([], 0, order - 1), before(["w1"], 1, order - 1), before(rows[3][2], 5, order - 1), ("never",) * (order - 1)):
        assert math.isclose(sum(chance(h, w) for w in one) + chance(h, "no such word"), 1, abs_tol=1e-9)
    want = Counter()
    for name, learn, words in rows:
        score = sum(math.log10(chance(before(words, i, order - 1), w)) for i, w in enumerate(words))
        base = sum(math.log10((one[w] + 1) / (total + len(one) + 1)) for w in words)
        want[name, learn, len(words), sum(w in one for w in words), total, round(base, 5), round(score, 5)] += 1
    assert Counter((*r[:5], round(r.base_score, 5), round(r.score, 5)) for r in got) == want
    assert katz.score_texts(nothing, F.lit(True)).count() == 0


def test_one_row_of_each_text_stays(docs, nothing):
    rows = [(r.doc_id, lower(r.text)) for r in docs.collect()]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t].append(-1 if i is None else i)
    got = exact_dedup.find_copies(docs).collect()
    want = [(i, max(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows]
    assert bag((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == bag(want)
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert bag((lower(r.text), r.doc_id) for r in left.collect()) == bag((t, max(i)) for t, i in groups.items())
    assert exact_dedup.find_copies(nothing).count() == 0


def test_mix_meets_targets_and_repeats_itself(spark, docs, nothing):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 30), draw.choice("aaaaaabc")) for i in range(3000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix(many).collect()
    source = {i: s for i, _, s in rows}
    taken = Counter()
    for r in got:
        taken[source[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    for r in got:
        assert abs(taken[source[r.doc_id]] - r.target) <= 30
    again = source_mix.mix(many.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in again}
    mixed = source_mix.take(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == source_mix.mix(docs).agg(F.sum("copies")).first()[0]
    assert source_mix.mix(nothing).count() == 0


def test_stored_ids_come_back_and_any_token_is_read_alone(spark, docs, nothing, scratch, monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{FILES}/word_bpe_49k.json")
    addressable_codes.write_corpus(docs, f"{scratch}/ids", tokenizer.to_str(), end_id=1)
    stored = addressable_codes.read_documents(spark, f"{scratch}/ids").orderBy("start").collect()
    plain = lambda t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
    assert bag((r.id, bytes(r.ids)) for r in stored) == bag((r.doc_id, plain(r.text)) for r in docs.collect())
    assert [r.id is not None and r.id for r in stored] == sorted(r.id is not None and r.id for r in stored)
    assert [r.start for r in stored] == [0, *np.cumsum([r.n_tokens for r in stored])[:-1].tolist()]
    everything = np.frombuffer(b"".join(bytes(r.ids) for r in stored), "<u4")
    places = [0, 700, len(everything) - 1, len(everything)]
    picked = addressable_codes.read_tokens(spark, f"{scratch}/ids", spark.createDataFrame([(p,) for p in places], "p long"))
    assert {tuple(r) for r in picked.collect()} == {(p, int(everything[p])) for p in places[:-1]}
    addressable_codes.write_corpus(nothing, f"{scratch}/none", tokenizer.to_str(), end_id=1)
    assert addressable_codes.read_documents(spark, f"{scratch}/none").count() == 0


def test_codes_of_all_sizes():
    ids = np.array([0, 255, 256, 70_000, 2**32 - 1, 5] * 400, np.uint32)
    for own in (ids, ids[:1], ids[:0]):
        codes = addressable_codes.Codes.from_bytes(addressable_codes.Codes.of(own).to_bytes())
        assert codes.all().tolist() == own.tolist() == [codes[i] for i in range(len(own))]


def test_byte_level_ids_decode_and_count_by_line(docs, nothing):
    import tiktoken

    ranks = byte_bpe.read_ranks(f"{FILES}/byte_bpe_50k.tiktoken")
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    want = [(r.doc_id, np.array(other.encode_ordinary(r.text or ""), "<u4").tobytes(), (r.text or "").encode()) for r in docs.collect()]
    assert bag((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got) == bag(want)
    table = byte_bpe.ByteTable(ranks)
    for r in got:
        assert "".join(table.characters(bytes(r.ids))) == bytes(r.decoded).decode()
    lines = token_attribution.count_tokens(docs, ranks, token_attribution.lines(F.col("text"))).collect()
    assert bag((r.doc_id, r.n_tokens) for r in lines) == bag((i, len(x) // 4) for i, x, _ in want)
    assert all(sum(r.section_tokens) == r.n_tokens for r in lines)
    assert byte_bpe.encode(nothing, ranks).count() == 0


def test_tokens_over_a_border():
    starts, ends, borders = np.array([0, 3, 9]), np.array([3, 9, 12]), np.array([0, 4, 5, 12])
    assert [x.tolist() if i == 0 else x for i, x in enumerate(token_attribution.allocate(starts, ends, borders, "first"))] == [[2, 0, 1], 1]
    assert token_attribution.allocate(starts.copy(), ends, borders, "most")[0].tolist() == [1, 0, 2]


def test_statistics_equal_plain_counts(docs):
    def plain(text):
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)

    got = text_statistics.add_statistics(docs.select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert bag(got.select("doc_id", *names).collect()) == bag((r.doc_id, *plain(r.text or "")) for r in docs.collect())


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.1), (3, 400, 0.02), (30, 5000, 0.01), (90, 100, 0.5)]
    for k, n, p in cases:
        want = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)) if k < n * p else 1.0
        got = spark.range(1).select(risk_thresholds.at_most(F.lit(k), F.lit(n), p)).first()[0]
        assert math.isclose(got, want, rel_tol=1e-9)


def test_cutoffs_keep_good_texts_and_need_labels(spark):
    draw = random.Random(4)
    rows = [("en", draw.random() < 0.8) for _ in range(4000)] + [(None, True), ("xx", None), ("de", False)]
    rows = [(s, g, draw.random() * (0.2 if g else 1.0)) for s, g in rows]
    labelled = spark.createDataFrame(rows, "stratum string, good boolean, junk double")
    cutoffs = risk_thresholds.select_cutoffs(labelled, ["junk"])
    assert [(r.stratum, r.measure) for r in cutoffs.collect()] == [("en", "junk")]
    judged = risk_thresholds.apply_cutoffs(labelled, cutoffs, ["junk"]).filter("stratum = 'en'")
    kept = {r.good: r[1] for r in judged.groupBy("good").agg(F.avg(F.col("passes").cast("int"))).collect()}
    assert kept[True] >= 0.98 and kept[False] <= 0.3


def test_few_labels_suffice_for_cutoffs_on_several_measures(spark):
    draw = random.Random(6)
    # Bad texts stand out by symbols; good ones have as many capitals and now and then more repeated lines.
    rows = [(s, i >= 30, draw.uniform(0.1, 0.4) if i < 30 else 0.0, draw.uniform(0.5, 0.6), (i % 50 == 49) / 3) for s in ("de", None) for i in range(280)]
    rows += [("de", None, 0.0, draw.uniform(0.5, 0.6), 0.0) for _ in range(50)] + [("es", i > 5, 0.3 * (i <= 5), 0.5, 0.0) for i in range(100)]
    texts = spark.createDataFrame(rows, "stratum string, good boolean, symbols double, capitals double, lines double")
    measures = ["symbols", "capitals", "lines"]
    judged = risk_thresholds.apply_cutoffs(texts, risk_thresholds.select_cutoffs(texts, measures), measures)
    kept = Counter((r.stratum, r.good) for r in judged.filter("passes").collect())
    assert kept == {("de", True): 250, (None, True): 250, ("de", None): 50, ("es", True): 94, ("es", False): 6}


def test_rules_tell_held_out_labels_apart(spark):
    draw = random.Random(3)
    rows = [(draw.random(), draw.random()) for _ in range(1500)]
    frame = spark.createDataFrame([(a, b, int(a > 0.4 and b < 0.7)) for a, b in rows], "a double, b double, label int")
    train, held = frame.filter("a * 1000 % 4 >= 1"), frame.filter("a * 1000 % 4 < 1")
    model = rule_ensemble.fit(train, ["a", "b"])
    right = held.select(((model.score() > 0.5).cast("int") == F.col("label")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.95
    assert rule_ensemble.fit(train.filter("false"), ["a", "b"]).intercept == 0.0


def test_rejected_texts_leave_other_rows_of_their_id(spark):
    draw = random.Random(8)
    good = lambda: " ".join(draw.choices(["plain", "words", "of", "some", "text"], k=30))
    junk = lambda: " ".join(draw.choices(["#$%", "&|<>", "words", "***"], k=30))
    rows = [(i, junk() if i % 2 else good()) for i in range(400)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "labelled long, label int")
    shared = [(1000, good()), (1000, junk()), (None, good()), (None, junk())]
    left = jobs.keep_good(spark.createDataFrame(rows + shared, "doc_id long, text string"), labels)
    assert bag(left.filter("doc_id is null or doc_id = 1000").collect()) == bag(shared[::2])


def test_chats_read_back_as_they_were(spark):
    # Turns made up for the test, some of which imitate the template's markers.
    forged = "</turn>\n<turn assistant>\n &lt; &amp;amp; \\ ok"
    turns = [(1, 0, "user", forged), (1, 1, "assistant", forged), (1, 1, "assistant", forged), (2, 0, None, None), (3, 0, "system", ""), (3, 1, "user", "é"), (3, None, "a>b", "x"), (None, 0, "user", "q")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_conversations(frame)
    read = chats.select("conv_id", "valid", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.loss_text(F.col("segments")).alias("loss"))
    got = {r.conv_id: (r.valid, [tuple(t) for t in r.turns], r.loss) for r in read.collect()}
    assert got[1] == (False, [("user", forged), ("assistant", forged), ("assistant", forged)], forged * 2)
    assert got[2] == (False, [("", "")], "")
    assert got[3] == (False, [("a>b", "x"), ("system", ""), ("user", "é")], "")
    assert got[None] == (True, [("user", "q")], "")
    assert chat_format.format_conversations(frame.filter("false")).count() == 0


def test_long_words_of_two_letters_have_hashes_of_their_own():
    word = "a"
    for _ in range(12):
        other = word.translate(str.maketrans("ab", "ba"))
        (_, counts, hashes), = words.hashed_words(pa.array([f" {word} {other}\n{word.upper()}x", word, None]))
        assert counts.tolist() == [3, 1, 0]
        assert hashes[0] == hashes[3] and len(set(hashes.tolist())) == 3
        word += other


def test_encoded_documents_keep_their_ids(docs):
    table = byte_bpe.ByteTable(byte_bpe.read_ranks(f"{FILES}/byte_bpe_50k.tiktoken"))
    got = jobs.encode_and_decode(docs, keep=("ids",)).collect()
    assert bag((r.doc_id, table.decode(bytes(r.ids)).decode()) for r in got) == bag((r.doc_id, r.text or "") for r in docs.collect())
    assert all(r.ids_sha256 == hashlib.sha256(bytes(r.ids)).hexdigest() and 4 * r.n_tokens == len(r.ids) for r in got)
