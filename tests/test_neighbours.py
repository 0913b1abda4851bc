"""Words in the same surroundings are neighbours, and near vectors are found."""

from __future__ import annotations

import random
import re

import numpy as np

from strata.operators.neighbours import nearest_neighbours, word_vectors


def test_near_vectors_are_found_in_blocks(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    points = np.repeat(centres, 10, axis=0) + rng.normal(size=(600, 16)) * 0.1
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    best = {(i, int(j)) for i, row in enumerate(cosine) for j in np.argsort(-row)[:3]}
    assert {(r.id, r.neighbour) for r in nearest_neighbours(frame, "id", "v", best=3).collect()} == best
    blocks = nearest_neighbours(frame, "id", "v", best=3, block=60, turns=6).collect()
    assert len(blocks) == 1800 and len({(r.id, r.neighbour) for r in blocks} & best) > 0.9 * len(best)


def test_only_names_are_put_in_order(spark, capsys):
    frame = spark.createDataFrame([(i, [float(i % 7), float(i % 11), 1.0]) for i in range(200)], "id long, v array<double>")
    nearest_neighbours(frame, "id", "v", block=50).explain()
    ordered = re.findall(r"rangepartitioning.*?ExistingRDD\[(.*?)\]", capsys.readouterr().out, re.DOTALL)
    assert ordered and not any("vector" in columns for columns in ordered)


def test_vectors_do_not_depend_on_batches(spark):
    words = spark.createDataFrame([("a b c a d".split(),), ("b a e b a".split(),), (["a"],), ([],), (None,)], "w array<string>")
    whole = {r.word: r.vector for r in word_vectors(words, "w", least=2, size=8).collect()}
    rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        cut = {r.word: r.vector for r in word_vectors(words, "w", least=2, size=8).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    assert set(whole) == set(cut) == {"a", "b"} and all(np.allclose(whole[w], cut[w]) for w in whole)
