"""Fingerprint links, tokenizer alignment and ranked search against plain Python versions.

All rows are made up for the tests. They hold NULLs, empty and long texts, repeated rows,
shared ids and extra columns whose names the operators use inside.
"""

import functools
import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bulkload.llm import jobs, lexical_search, simhash_blocks, token_alignment

FILES = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, id string, print string, batch string, terms string, score string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def bag(rows):
    return Counter(map(tuple, rows))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(50)] + ["The", "É", "日本", "a,b", "it's", "x́", "<s>", "<|endoftext|>", "non break"]
    texts = [" ".join(draw.choices(words, k=n)) for n in (1, 2, 3, 30, 90, 200, 400, 5000)]
    texts += [t + " end" for t in texts[3:]] + [texts[5].upper(), texts[6].replace(" ", "\n", 5)]
    texts += ["", " \n ", None, " a  b \n\n c ", "▁ already marked", "tab\tand \x00 nul", "trailing ", "W1", "ÀÉ w1 w1"]
    rows = [(i, t, "x", None, "y", "z", None) for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (5, "another text of id five", *[None] * 5), (None, texts[6], *[None] * 5), (None, "w2 w3", *[None] * 5)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text):
    words = WORDS.findall(lower(text))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= bits:
            group = [group[a] if g == group[b] else g for g in group]
    return group


def test_fingerprints_link_like_all_pairs(docs, nothing):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    group = plain_components([p for _, p in rows], 3)
    least = lambda g: min((i for (i, _), own in zip(rows, group, strict=True) if own == g and i is not None), default=None)
    want = [(i, f"{p:016x}", least(g)) for (i, p), g in zip(rows, group, strict=True)]
    assert bag(simhash_blocks.near_duplicates(docs).collect()) == bag(want)
    assert simhash_blocks.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("part", [7, 4000])
def test_close_fingerprints_connect_in_groups_of_any_size(spark, monkeypatch, part):
    monkeypatch.setattr(simhash_blocks, "PART", part)
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(6)] + [0, (1 << 64) - 1]
    prints = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for c in centres for _ in range(40)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash_blocks.find_links(spark.createDataFrame([(p,) for p in signed], "print long"), 3).collect()
    assert all(((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3 for a, b in links)
    place = {p: i for i, p in enumerate(signed)}
    group = list(range(len(signed)))
    for a, b in links:
        old, new = group[place[b]], group[place[a]]
        group = [new if g == old else g for g in group]
    same = lambda groups: {frozenset(i for i, g in enumerate(groups) if g == x) for x in groups}
    assert same(group) == same(plain_components(list(prints), 3))


@functools.cache
def models():
    with open(f"{FILES}/byte_bpe_50k.json", encoding="utf-8") as one, open(f"{FILES}/piece_bpe_32k.model", "rb") as two:
        return one.read(), two.read()


def plain_alignment(text):
    """(a ids, b ids, groups, links as pairs of ids) of one text, token by token."""
    first, second = Tokenizer.from_str(models()[0]), SentencePieceProcessor(model_proto=models()[1])
    first.encode_special_tokens = True
    a = [(i, first.decode([i])) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
    byte_of = {c: b for b, c in enumerate(token_alignment.byte_characters())}
    a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i, _ in a]
    b = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
    b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in b]
    data = f" {text or ''}".encode()
    if not text or any(b"".join(x for _, x in side) != data for side in (a, b)):
        return [], [], "", []
    spans = []
    for side in (a, b):
        ends = list(itertools.accumulate(len(x) for _, x in side))
        spans.append([(i, end - len(x), end) for (i, x), end in zip(side, ends, strict=True)])
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    groups, before = [], 0
    for cut in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if before <= s and e <= cut) for side in spans))
        before = cut
    return [i for i, _ in a], [i for i, _ in b], ";".join(groups), links


def test_alignment_equals_comparing_all_tokens(docs, nothing, monkeypatch):
    monkeypatch.setattr(token_alignment, "BATCH_TOKENS", 300)
    rows = docs.filter("length(text) < 2000 or text is null")
    plain = [(r.doc_id, *plain_alignment(r.text)) for r in rows.collect()]
    count = Counter(pair for *_, links in plain for pair in set(links))
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(n, highest.get(a, 0))
    want = [
        (i, len(a), len(b), len(groups.split(";")) if groups else 0, len(links), hashlib.sha256(groups.encode()).hexdigest() if groups else "",
         sum(count[x] == highest[x[0]] for x in links), sum(count[x] for x in links))
        for i, a, b, groups, links in plain
    ]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert bag(jobs.align_documents(rows).select(names).collect()) == bag(want)
    assert sum(not groups for *_, groups, _ in plain) >= 3
    assert jobs.align_documents(nothing).count() == 0
    blank = jobs.align_documents(docs.filter("text is null or text = ''")).select(names[1:]).distinct().collect()
    assert [tuple(r) for r in blank] == [(0, 0, 0, 0, "", 0, 0)]


def plain_search(docs, items, k):
    held = [(i, TERMS.findall(lower(t))) for i, t in docs]
    full = [own for _, own in held if own]
    n, length = len(full), sum(map(len, full))
    holding = Counter(term for own in full for term in set(own))
    for name, text in items:
        found = []
        for i, own in held:
            times = Counter(own)
            m = 75 + 25 * len(own) * n // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 12 * m))
                for t in TERMS.findall(lower(text)) if times[t]
            )
            if score > 0:
                found.append((-score, i is None, i or 0))
        for rank, (score, unnamed, i) in enumerate(sorted(found)[:k], 1):
            yield name, rank, None if unnamed else i, -score


@pytest.mark.parametrize("together", [500, 4])
def test_search_equals_scoring_every_document(spark, docs, nothing, monkeypatch, together):
    monkeypatch.setattr(lexical_search, "ITEMS", together)
    monkeypatch.setattr(lexical_search, "CELLS", 3000)
    draw = random.Random(9)
    more = [(100 + i, " ".join(draw.choices([f"w{j}" for j in range(i % 70 + 1)], k=draw.randint(1, 60))), *[None] * 5) for i in range(600)]
    many = docs.union(spark.createDataFrame(more, SCHEMA))
    items = [(i, " ".join(draw.choices([f"W{j}" for j in range(9 * i + 1)], k=12))) for i in range(20)]
    items += [(3, "w5 w5 É"), (None, "日本 it's"), (50, None), (51, "unheard"), (52, "")]
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, id string")
    got = lexical_search.search(many, asked, k=5).collect()
    assert bag(got) == bag(plain_search([(r.doc_id, r.text) for r in many.collect()], items, 5))
    assert lexical_search.search(nothing, asked).count() == 0
    assert lexical_search.search(docs, asked.filter("false")).columns == ["item_id", "rank", "doc_id", "score"]


def test_most_documents_of_a_corpus_are_passed_over(monkeypatch):
    draw = np.random.default_rng(2)
    counts = np.zeros((40, 400), np.int64)
    for item in range(40):
        counts[item, 10 * item : 10 * item + 10] = 1
    root = lexical_search.ItemNode(counts, lexical_search.item_order(counts), 3)
    scored = 0
    for start in range(0, 20_000, 2000):
        gains = np.zeros((2000, 400))
        topic = draw.integers(0, 40, 2000)
        for j in range(10):
            gains[np.arange(2000), 10 * topic + j] = draw.integers(0, 1000, 2000) * (draw.random(2000) < 0.5)
        ids = np.column_stack((np.zeros(2000, np.int64), np.arange(start, start + 2000)))
        scored += lexical_search.DocTree(gains, ids, root).search(root)
    assert scored < 0.2 * 20_000 * len(list(root.leaves()))
