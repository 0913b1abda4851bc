"""Ranked search, runs of repeated words and prefix token counts against plain versions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import ranked_search, token_counts, word_runs

ODD_TEXTS = [None, "", " \n", "x", "Ünï cødé 漢字 A-b", "long " * 30_000]


def plain_search(docs, items, best):
    terms = lambda t: Counter(w.lower() if w.isascii() else w for w in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", t or ""))
    docs = [(i, terms(t)) for i, t in docs]
    documents, words = sum(bool(t) for _, t in docs), sum(t.total() for _, t in docs)
    held, out = Counter(w for _, t in docs for w in t), []
    for item, text in items:
        scores = []
        for i, t in docs:
            norm = 25 + 75 * t.total() * documents // max(words, 1)
            score = sum(n * math.floor(1000 * math.log((2 * documents + 2) / (2 * held[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * norm))
                        for w, n in terms(text).items() if t[w])
            scores += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("slice_documents", [16, 2048])
def test_search_matches_plain_scores(spark, monkeypatch, slice_documents):
    monkeypatch.setattr(ranked_search, "SLICE_DOCUMENTS", slice_documents)
    rng = random.Random(4)
    words = [f"W{int(rng.paretovariate(0.5)) % 400}" for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(300)]
    docs += [(300, docs[5][1]), (301, docs[5][1]), *enumerate(ODD_TEXTS, 302)]  # equal scores are listed by id
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(15)] + [(15, docs[5][1]), (16, "nowhere"), (17, None), (18, "long 漢字")]
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, row int, slice int").repartition(5)
    got = ranked_search.search(frame, spark.createDataFrame([*items, items[0]], "item_id long, text string"), best=4)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 4)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in ranked_search.search(docs, items).orderBy("rank").collect()] == [(1, 1), (2, 1)]
    assert ranked_search.search(docs.limit(0), items).isEmpty() and ranked_search.search(docs, items.limit(0)).isEmpty()


def plain_runs(words, exponent):
    out = []
    for period in range(1, len(words) // exponent + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                part = words[start:start + length]
                if length >= max(6, exponent * period) and not any(part[q:] == part[:-q] for q in range(1, period)):
                    out.append((start, length, period))
                start = i + 1
    return sorted(out)


def test_runs_match_plain_comparison():
    rng = random.Random(7)
    for turn in range(1500):
        letters = "abcd"[:rng.randint(1, 4)]
        words = rng.choices(letters, k=rng.randint(0, 50))
        words[20:20] = rng.choices(letters, k=rng.randint(1, 7)) * rng.randint(0, 7)
        assert word_runs.find_runs(words, exponent=3 + turn % 2) == plain_runs(words, 3 + turn % 2)


def test_texts_lose_repeated_words(spark):
    rows = [*ODD_TEXTS, "a  b\tx y x y x y x y x z", "no no no", "ü-1 " * 6]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id int, text string, runs string")
    got = {r.doc_id: r for r in word_runs.mark_runs(docs).collect()}
    assert [got[i].repetition.words for i in range(9)] == [0, 0, 0, 1, 4, 30_000, 12, 3, 6] and got[0].runs == "x"
    assert [tuple(r) for r in got[6].repetition.runs] == [(2, 9, 2)] and got[6].repetition.collapsed == "a b x y z"
    assert [tuple(r) for r in got[5].repetition.runs] == [(0, 30_000, 1)] and got[5].repetition.collapsed == "long"
    assert got[7].repetition.runs == [] and got[8].repetition.collapsed == "ü-1" and got[0].repetition.collapsed == ""
    digest = {r.doc_id: r for r in word_runs.run_digest(docs).collect()}
    assert tuple(digest[6])[1:6] == (1, 2, 9, 2, 4500) and tuple(digest[0])[1:6] == (0, None, None, None, None)
    assert word_runs.mark_runs(docs.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_prefix_has_its_own_count(vocabulary):
    encode = Tokenizer.from_file(vocabulary).encode
    with open(vocabulary, encoding="utf-8") as file:
        counts = token_counts.PrefixCounts(file.read())
    rng = random.Random(3)
    parts = ["a", "th", "e", " ", "  ", "\n", "'", "'re", "ll", "12", "!", "é", "漢", "🎉", "\x1c", "<|endoftext|>", "--------", "\t", " The", "ization"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(150)] + ["I'll we've they're", "a" * 300, " leading  and trailing \n ", "<|endoftext|>"]
    for text, got in zip(texts, counts.of_texts(texts), strict=True):
        assert got.tolist() == [len(encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]


def test_texts_are_cut_to_budgets(spark, vocabulary):
    encode = Tokenizer.from_file(vocabulary).encode
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, Prefix_Tokens int")
    counted = token_counts.count_prefixes(docs, vocabulary)
    kept = token_counts.characters_within(F.col("prefix_tokens"), 7)
    rows = counted.withColumns({"whole": F.element_at("prefix_tokens", -1), "kept": kept, "three": token_counts.tokens_of(F.col("prefix_tokens"), 3)}).collect()
    size = lambda text: len(encode(text or "", add_special_tokens=False).ids)
    assert len(rows) == len(ODD_TEXTS) and all(r.whole == size(r.text) and r.three == size((r.text or "")[:3]) for r in rows)
    for r in rows:
        text = (r.text or "")[:100]
        assert r.kept == max(i for i in range(len(text) + 1) if size(text[:i]) <= 7)
    assert token_counts.count_prefixes(docs.limit(0), vocabulary).isEmpty()
