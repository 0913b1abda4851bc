"""Ordered page patterns against counting by hand."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

import pytest

from strata.operators.sequences import frequent_sequences
from strata.plans.clickstream import page_sequences_job


def shows(pattern, sequence):
    rest = iter(sequence)
    return all(item in rest for item in pattern)


@pytest.mark.parametrize("longest", [2, 4])
def test_sequences_match_counting_all_patterns(spark, longest):
    rng = random.Random(longest)
    visitors = {u: [(datetime(2024, 3, 1) + timedelta(minutes=rng.randint(0, 5000)), rng.choice("aaabbcd")) for _ in range(rng.randint(1, 9))] for u in range(40)}
    visitors[1] = [(datetime(2024, 3, 1) + timedelta(seconds=i * 7), rng.choice("aaaaaaaaaaaab" if i < 3000 else "aaac")) for i in range(4000)]  # very active
    rows = [(u, ts, url) for u, steps in visitors.items() for ts, url in steps] + [(None, datetime(2024, 3, 1), "a"), (99, None, "a")]
    rng.shuffle(rows)
    got = {tuple(r["items"]): r["keys"] for r in frequent_sequences(spark.createDataFrame(rows, "u long, t timestamp, p string"), "u", "t", "p", 0.2, longest).collect()}
    sequences = [[url for _, url in sorted(steps)] for steps in visitors.values()]
    counts = {p: sum(shows(p, s) for s in sequences) for n in range(1, longest + 1) for p in itertools.product("abcd", repeat=n)}
    assert got == {p: n for p, n in counts.items() if n >= 8} and any(len(p) == longest for p in got)


def test_parts_of_a_page_sequence_are_as_frequent(spark, odd_dir):
    got = {tuple(r.pages): r.visitors for r in page_sequences_job(spark, odd_dir).collect()}
    assert any(len(p) > 1 for p in got)
    assert all(got[p[:i] + p[i + 1:]] >= n for p, n in got.items() if len(p) > 1 for i in range(len(p)))


def test_no_events_have_no_sequences(spark):
    assert frequent_sequences(spark.createDataFrame([], "u long, t timestamp, p string"), "u", "t", "p").isEmpty()
