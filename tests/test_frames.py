"""Frame operators against direct computations on small invented tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import frames


def test_ordinal_matches_row_number(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 1000).alias("k"))
    got = frames.with_ordinal(df, [F.col("k")], partitions=7)
    want = df.withColumn("o", F.row_number().over(Window.orderBy("k")))
    assert sorted((r.k, r.ordinal) for r in got.collect()) == sorted((r.k, r.o) for r in want.collect())


def test_slice_and_cycle(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "k")
    picked = [r.k for r in frames.slice_rows(df, [F.col("k")], positions=[1], ranges=[(4, 5)]).orderBy("k").collect()]
    assert picked == [1, 4, 5]
    dropped = frames.slice_rows(df, [F.col("k")], positions=[1], ranges=[(4, 5)], exclude=True).count()
    assert dropped == 7
    cyc = {r.k: r.c for r in frames.assign_cyclic(df, [F.col("k")], ["a", "b", "c"], "c").collect()}
    assert [cyc[i] for i in range(1, 8)] == ["a", "b", "c", "a", "b", "c", "a"]


def test_panel_from_sequence_column_major(spark):
    df = spark.range(1, 7).withColumnRenamed("id", "v")
    cells = {(r.row, r.col): r.value for r in frames.panel_from_sequence(df, [F.col("v")], "v", 2, 3).collect()}
    assert cells == {(1, 1): 1, (2, 1): 2, (1, 2): 3, (2, 2): 4, (1, 3): 5, (2, 3): 6}
    t = {(r.row, r.col): r.value for r in frames.panel_transpose(
        frames.panel_from_sequence(df, [F.col("v")], "v", 2, 3, by_row=True)).collect()}
    assert t[(1, 2)] == 4 and t[(3, 1)] == 3


def test_sequences_and_repeats(spark):
    assert [r.value for r in frames.generate_sequence(spark, 1, 2, by=0.25).collect()] == [1, 1.25, 1.5, 1.75, 2]
    assert [r.value for r in frames.generate_sequence(spark, 0, 10, length=3).collect()] == [0, 5, 10]
    assert frames.repeat_rows(spark.range(3), each=2, times=3).count() == 18


def test_explode_parallel_modes(spark):
    df = spark.createDataFrame([(1, [1, 2], ["a", "b"])], "k int, x array<int>, y array<string>")
    assert frames.explode_parallel(df, ["x", "y"]).count() == 2
    assert frames.explode_parallel(df, ["x", "y"], "product").count() == 4


def test_central_stats_and_shares(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 7.0), ("b", 3.0), ("b", None)],
                               "g string, v double")
    r = {x.g: x for x in frames.central_stats(df, ["g"], "v").collect()}
    assert r["a"].mode == 2.0 and r["a"].median == 2.0 and r["a"].mean == 3.0 and r["a"].mad == 2.0
    assert r["b"].n == 1 and r["b"].sem is None
    counts = spark.createDataFrame([("x", 1), ("y", 2), ("z", 5)], "label string, n bigint")
    shares = frames.share_of_total(counts, "n", "label").collect()
    assert abs(sum(s.share for s in shares) - 100) < 0.02
    assert {s.caption for s in shares} == {"12.5% (x)", "25% (y)", "62.5% (z)"}


def test_join_helpers(spark):
    a = spark.createDataFrame([(1, "x"), (None, "n")], "k int, v string")
    b = spark.createDataFrame([(1, "y"), (None, "m")], "k int, V string")
    assert frames.join_on_keys([a, b], ["k"]).columns == ["k", "v", "V_1"]
    assert frames.left_enrich(a, b.withColumnRenamed("V", "w"), ["k"]).where("w is not null").count() == 1
    assert frames.left_enrich(a, b.withColumnRenamed("V", "w"), ["k"], null_keys_match=True).where(
        "w is not null").count() == 2
    m = frames.merge_tables(a.withColumnRenamed("k", "id"), b, "id", "k")
    assert m.columns == ["id", "v", "V"] and m.count() == 1
