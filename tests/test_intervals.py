"""Interval joins against comparing every pair."""

from __future__ import annotations

import random

from strata.operators.intervals import join_intervals


def test_points_meet_all_intervals_that_hold_them_once(spark):
    rng = random.Random(1)
    points = [(i, rng.choice("ab"), rng.randint(-3000, 3000)) for i in range(400)] + [(400, "a", None), (401, None, 5), (402, "a", 7), (403, "a", 7)]
    spans = []
    for i in range(200):
        first = rng.randint(-3000, 3000)
        spans.append((i, rng.choice("ab"), first, first + int(rng.paretovariate(0.5)) % 4000 - 2))
    spans += [(200, "a", None, 5), (201, "a", 5, 5), (202, "b", -10**6, 10**6)]
    joined = join_intervals(spark.createDataFrame(points, "p int, k string, at int"), spark.createDataFrame(spans, "s int, k string, first bigint, last bigint"),
                            "at", "first", "last", ("k",))
    got = sorted((r.p, r.s) for r in joined.select("p", "s").collect())
    assert got == sorted((p, s) for p, k, at in points for s, other, first, last in spans if k == other and None not in (at, first) and first <= at <= last)
    assert "CartesianProduct" not in (plan := joined._jdf.queryExecution().toString()) and "NestedLoop" not in plan


def test_no_intervals(spark):
    points = spark.createDataFrame([(1,)], "at int")
    assert join_intervals(points, spark.createDataFrame([], "first int, last int"), "at", "first", "last").isEmpty()


def test_points_are_not_repeated_for_intervals_of_one_length(spark):
    points = spark.range(100).withColumnRenamed("id", "at")
    spans = spark.createDataFrame([(i, i + 36) for i in range(0, 60, 7)], "first bigint, last bigint")
    joined = join_intervals(points, spans, "at", "first", "last")
    assert joined.count() == 9 * 37
    assert joined._jdf.queryExecution().analyzed().toString().count(" AS level") <= 2
