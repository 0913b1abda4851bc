"""Fits that should find what the tests planted."""

from __future__ import annotations

import numpy as np
import pytest

from strata.operators import topics
from strata.plans.profiles import position_durations, position_durations_job

DURATIONS = "g string, t double, over boolean"


def test_open_jobs_last_longer_than_so_far(spark, odd_dir):
    got = position_durations_job(spark, odd_dir).toPandas()
    assert len(got) and (got.ended <= got.jobs).all() and got["shape"].nunique() == 1 and (got.median_days > 0).all()
    job = "struct<position:string,startDate:string,EndDate:string,business:string,contractType:string>"
    schema = ("student_id long, firstname string, lastname string, graduated boolean, institutionOfOrigin string, regionOfOrigin struct<name:string>,"
              f"curriculum array<struct<experiences:array<{job}>,skills:array<string>>>")
    dates = [("01-01-2020", "11-01-2020"), ("01-01-2020", "31-01-2020"), ("01-01-2020", "PRESENT"), ("01-01-2020", "01-01-2030"), ("01-01-2020", "x"),
             ("31-02-2020", "PRESENT"), ("05-01-2020", "05-01-2020")]
    student = (1, "A", "B", True, "C", ("D",), [([("cook", a, b, "E", "F") for a, b in dates], None)])
    row = position_durations(spark.createDataFrame([student], schema)).first()
    assert (row.position, row.jobs, row.ended) == ("cook", 4, 2) and row.median_days > 1000


def test_few_steps_find_the_same_weights(monkeypatch):
    rng = np.random.default_rng(3)
    likely = rng.gamma(100, 0.01, (10, 200))  # topics that share all their words, where plain steps creep
    chances, counts = [likely[:, rng.permutation(200)[:80]] for _ in range(50)], [rng.integers(1, 5, 80).astype(float) for _ in range(50)]
    taken = []
    digamma = topics.exp_digamma

    def evidence(weights):
        return np.array([(n * np.log(w / w.sum() @ c)).sum() for w, c, n in zip(weights, chances, counts)])

    def counted(x):
        taken.append(len(x))
        return digamma(x)

    monkeypatch.setattr(topics, "exp_digamma", counted)
    quick, quick_steps = topics.topic_weights(chances, counts), sum(taken)
    taken.clear()
    monkeypatch.setattr(topics, "DRAWN_OUT", 0)
    plain, plain_steps = topics.topic_weights(chances, counts), sum(taken)
    assert quick_steps * 4 < plain_steps
    assert evidence(quick).sum() == pytest.approx(evidence(plain).sum(), rel=1e-3)
    assert quick.sum(axis=1) == pytest.approx([n.sum() + 10 * topics.PRIOR for n in counts])
