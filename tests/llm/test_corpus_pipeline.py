"""The whole pipeline and each of its stages on odd rows; texts and credentials are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, lang string, Size int, key string, row int, `a.b` int, value string, secrets string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    question = "Here Tom has 5 apples and buys 12 kg of pears from Anna today"
    copied = prose(80)
    texts = [prose(rng.randint(20, 90)) for _ in range(60)] + [copied] * 3 + [copied + " more", f"x {question} y", f"{prose(20)} password = hunter2secret", None, "", "long " * 30_000]
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "en", i, "k", i, i, "v", "s") for i, t in enumerate(texts)]
    rows += [rows[3], (None, prose(30), "s1", None, None, None, None, None, None, None)]
    out = {}
    for name, docs in (("odd", rows), ("empty", [])):
        folder = str(tmp_path_factory.mktemp(name))
        spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, 1, int(i % 7 == 0)) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        out[name] = folder, texts, question, copied
    return out


def test_stages_keep_columns_and_drop_what_they_should(spark, tables):
    folder, texts, question, copied = tables["odd"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES}
    assert all(df.columns == docs.columns for name, df in results.items() if name not in ("secrets", "source mix"))
    got = {name: [(r.doc_id, r.text) for r in df.collect()] for name, df in results.items()}
    near = [t for _, t in got["near copies"] if t and t.startswith(copied)]
    assert len(near) == 1 and sum(t == texts[3] for _, t in got["near copies"]) == 1
    assert len(got["benchmark leaks"]) == len(texts) + 1 and not any(question in (t or "") for _, t in got["benchmark leaks"])
    assert len(got["secrets"]) == len(texts) + 2 and not any("hunter2secret" in (t or "") for _, t in got["secrets"])
    assert 30 < len(got["source mix"]) and set(got["source mix"]) <= {(r.doc_id, r.text) for r in docs.collect()}


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_whole_pipeline(spark, tables, name):
    folder, texts, question, _ = tables[name]
    got = corpus_pipeline.run(spark, folder)
    rows = got.collect()
    assert {"doc_id", "text", "source", "key", "a.b", "taken"} <= set(got.columns)
    assert (len(rows) > 30) == (name == "odd") and not any(question in r.text or "hunter2secret" in r.text for r in rows)
