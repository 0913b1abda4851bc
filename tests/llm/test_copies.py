"""Similar texts, leaked questions, repeated strings and near vectors against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import decontamination, repeats, similarity, vectors


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = [f"v{i}" for i in range(500)]
    out = []
    for group in range(12):
        base = list(rng.choice(words, 120))
        for copy in range(1 + group):
            text = list(base)
            for _ in range(copy % 4):
                text[rng.integers(120)] = "changed"
            out.append(" ".join(text))
    return [*enumerate([*out, None, "", "!?", "two words", "Two words"]), (3, out[3])]


def test_similar_texts_match_brute_force(spark, rows):
    got = similarity.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if (w := (t or "").strip("!?").lower().split()) else set() for _, t in rows]
    links = Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            links[rows[i]] += i != j and bool(a) and len(a & b) >= 0.8 * len(a | b)
    texts = dict(rows)
    repeated = Counter(r[0] for r in rows)
    assert len(got) == len(rows)
    assert all(r.n_links == links[r.doc_id, texts[r.doc_id]] / repeated[r.doc_id] for r in got)
    assert all(r.class_id <= r.doc_id for r in got)


def test_one_of_each_class_stays(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    kept = similarity.keep_one_of_each(docs)
    again = similarity.join_similar(kept).collect()
    assert kept.columns == docs.columns and all(r.n_links == 0 for r in again)
    assert sum(r.doc_id == 3 for r in again) <= 1
    assert similarity.keep_one_of_each(docs.limit(0)).count() == 0


def test_reworded_questions_leak(spark):
    item = "Here Tom has 5 apples and buys 12 kg of pears from Anna today"
    rows = [(1, f"We know that {item[5:]}, he said."), (2, "nothing"), (3, None), (4, "Then Bob has 7 apples and buys 3 kg of pears from Sue today"),
            (5, "Then Bob has 7 apples and buys 7 kg of pears from Sue today"), (4, "other text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (9, item), (10, None), (11, "short")], "item_id long, text string")
    found = {r.doc_id: r.reworded for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {1: False, 4: True, 5: True}  # in 5, two different numbers became the same one
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, items).collect()) == [2, 3, 4]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


# The questions and answers below are made up for the tests.
def leaks(spark, docs, items):
    found = decontamination.find_leaks(spark.createDataFrame(enumerate(docs), "doc_id long, text string"),
                                       spark.createDataFrame(enumerate(items), "item_id long, text string"))
    return {(r.doc_id, r.item_id): r.reworded for r in found.collect()}


def test_short_questions_leak(spark):
    items = ["What is 12 + 45?", "Who wrote Hamlet?", "How old is Anna?", "Add 5 kg of 6 kg to 7 kg of 8 kg", "!?", ""]
    docs = ["Question 3: what is 12 + 45? 57.", "They asked: Who wrote Hamlet? Anna knew.", "Who wrote Macbeth? What is 12 or 46?", "Tell me how old is Ben",
            "Add 1 kg of 2 kg to 3 kg of 4 kg", "!?", "Who wrote"]
    assert leaks(spark, docs, items) == {(0, 0): False, (1, 1): False, (3, 2): True, (4, 3): True}


def test_names_at_sentence_starts_may_change(spark):
    items = ["Anna has 3 apples. Ben has 4 apples. Carl has 5 apples."]
    docs = ["Dora has 7 apples. Emil has 8 apples. Fay has 9 apples.", "So Anna has 3 apples. Ben has 4 apples. Carl has 5 apples.", "Anna has 3 pears. The end."]
    assert leaks(spark, docs, items) == {(0, 0): True, (1, 0): False}


def test_only_clashing_values_are_discounted(spark):
    items = ["Here we see that 5 apples lie on the old table and then 5 more pears lie there", "if 5 are red and 5 are blue"]
    docs = ["Here we see that 7 apples lie on the old table and then 8 more pears lie there", "if 1 are red and 2 are blue or not"]
    assert leaks(spark, docs, items) == {(0, 0): True, (1, 1): True}


def test_a_common_phrase_brings_no_pairs_together(spark, monkeypatch):
    rng = np.random.default_rng(4)
    words = lambda: " ".join(f"w{i}" for i in rng.integers(0, 10**6, 20))
    items = [f"Please choose the one right answer below {words()}" for _ in range(80)]
    docs = [f"Please choose the one right answer below {words()}" for _ in range(80)] + [items[7]]
    pairs, plain = [], decontamination.likely_pairs
    monkeypatch.setattr(decontamination, "likely_pairs", lambda *a: pairs.append(plain(*a)) or pairs[0])
    assert leaks(spark, docs, items) == {(80, 7): False}
    assert pairs[0].select("d", "i").distinct().count() == 1


def test_suffixes_are_sorted():
    rng = np.random.default_rng(0)
    for _ in range(40):
        text = bytes(rng.integers(97, 97 + rng.integers(1, 4), rng.integers(1, 300)).astype(np.uint8))
        assert repeats.suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_strings_match_brute_force(spark):
    rng = np.random.default_rng(6)
    prose = lambda n: "".join(rng.choice(list("abcdé "), n))
    passage, long = prose(600), prose(3000)
    texts = [prose(200) + passage + prose(100), passage[50:] + prose(500), long, long, long[:1500] + "X" + long[1500:], "z" * 900, prose(399), None, ""]
    count = Counter(b[i:i + 400] for t in texts for b in [(t or "").encode()] for i in range(len(b) - 399))
    for row in repeats.remove_repeats(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect():
        text = (texts[row.doc_id] or "").encode()
        gone = {j for i in range(len(text) - 399) if count[text[i:i + 400]] > 1 for j in range(i, i + 400)}
        assert bytes(row.text.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert row.text.removed == len(gone) and row.text.spans == sum(i - 1 not in gone for i in gone)


@pytest.mark.parametrize("size", [3, 16])
def test_near_vectors_match_brute_force(spark, size):
    """Few dimensions crowd the vectors, so the trees have nodes on all levels."""
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(20, size))
    points = [(centres[i % 20] + rng.normal(size=size) * 0.2).tolist() for i in range(400)]
    odd = [None, [], [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] * size, points[0], points[0]]
    got = vectors.link_vectors(spark.createDataFrame(enumerate([*points, *odd]), "vec_id long, embedding array<double>")).toPandas().set_index("vec_id").sort_index()
    unit = np.array([*points, points[0], points[0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert got.n_links[:400].tolist() == links[:400].tolist() and got.n_links[406:].tolist() == links[400:].tolist()
    assert (got.n_links[400:406] == 0).all() and (got.component_id[400:406] == got.index[400:406]).all()


def test_near_vectors_match_brute_force_over_tiles_of_blocks(spark, monkeypatch):
    for name, value in (("BLOCK_ROWS", 16), ("TILES", 3), ("TILE_BLOCKS", 4)):
        monkeypatch.setattr(vectors, name, value)
    rng = np.random.default_rng(5)
    points = rng.normal(size=(40, 8))[rng.integers(0, 40, 300)] + rng.normal(size=(300, 8)) * 0.2
    got = vectors.link_vectors(spark.createDataFrame(enumerate(points.tolist()), "vec_id long, embedding array<double>")).toPandas().sort_values("vec_id")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    reached = near
    while (further := reached @ reached).sum() > reached.sum():
        reached = further
    assert got.n_links.tolist() == (near.sum(1) - 1).tolist()
    assert got.component_id.tolist() == reached.argmax(1).tolist()


def test_few_wide_nodes_do_not_widen_the_walk(monkeypatch):
    """Among vectors in all directions, a few groups must not make their nodes meet all others' points."""
    rng = np.random.default_rng(8)
    points = rng.normal(size=(1200, 64))
    points[:200] = points[200:220].repeat(10, 0) + rng.normal(size=(200, 64)) * 0.6
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    compared = []
    einsum = np.einsum
    monkeypatch.setattr(np, "einsum", lambda how, a, b: compared.append(len(a)) or einsum(how, a, b))
    batch = pa.record_batch({"block": np.zeros(1200, np.int64), "node": np.arange(1200), "copies": np.ones(1200, np.int64),
                             "unit": pa.array([p.tobytes() for p in points], pa.binary())})
    rows = pa.Table.from_batches(vectors.plant(iter([batch])))
    tree = vectors.Tree(vectors.units_of(rows), [rows[c].to_numpy() for c in ("top", "middle", "low")])
    found = sum(len(p) for p, _ in vectors.close_pairs(tree, tree, 0.9))
    assert found == (points @ points.T >= 0.9).sum()
    assert sum(compared) < 20 * 1200
