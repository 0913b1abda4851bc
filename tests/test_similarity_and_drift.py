"""Similar columns, distances between distributions and calibrated scores."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from strata.operators.cosines import similar_columns
from strata.operators.distributions import distribution_distance


@pytest.fixture(scope="module")
def visits():
    rng = random.Random(3)
    return [(u, p) for u in range(6000) for p in range(12) if rng.random() < (0.7 if p % 3 == u % 3 else 0.15) / (1 + p // 6)] + [(1, 0), (1, 0), (None, 3), (4, None)]


def exact_cosines(visits):
    rows = defaultdict(set)
    for u, p in visits:
        if u is not None and p is not None:
            rows[p].add(u)
    return {(a, b): len(rows[a] & rows[b]) / math.sqrt(len(rows[a]) * len(rows[b])) for a in rows for b in rows if a < b}


def test_sampled_cosines_are_close(spark, visits):
    exact, frame = exact_cosines(visits), spark.createDataFrame(visits, "u int, p int")
    whole = {(r.a, r.b): r.similarity for r in similar_columns(frame, "u", "p").collect()}
    assert whole == pytest.approx({k: v for k, v in exact.items() if v >= 0.1})
    sampled = {(r.a, r.b): r.similarity for r in similar_columns(frame.repartition(3), "u", "p", precision=1000).collect()}
    assert sampled != whole and all(sampled[k] == pytest.approx(v, rel=0.2) for k, v in exact.items() if v >= 0.3)


def test_distance_between_distributions(spark):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 30 + 5 * later)) if rng.random() < 0.9 else None, later) for g in "xy" for later in (False, True) for _ in range(700)]
    rows += [("only one side", 1.0, True), ("nothing", None, False)]
    got = {r.g: tuple(r)[1:] for r in distribution_distance(spark.createDataFrame(rows, "g string, v double, later boolean"), "g", "v", "later").collect()}
    for g in "xy":
        a, b = (np.array([v for h, v, later in rows if h == g and later is side and v is not None]) for side in (False, True))
        assert got[g] == (len(a), len(b), pytest.approx(max(abs((a <= v).mean() - (b <= v).mean()) for v in range(40))))
    assert got["only one side"] == (0, 1, None) and got["nothing"] == (0, 0, None)
