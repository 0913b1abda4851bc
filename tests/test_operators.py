"""Operators against brute-force versions on small invented rows (odd cases included)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import graphs
from strata.operators.ranking import rank_by_value, top_k_per_group
from strata.operators.timeseries import asof_last, gap_sessions
from strata.plans import quakes
from strata.plans.quakes import check_same_rows, quake_partitioned_write, quake_upsert_by_id
from strata.sources.collections import export_report_csv, publish_reports, read_report_csv


def _ts(sec):
    return dt.datetime(2024, 3, 1) + dt.timedelta(seconds=sec)


def test_rank_by_value_matches_window_rank(spark):
    rows = [(f"e{i}", v) for i, v in enumerate([5, 3, 5, 1, 3, 3, 9, None])]
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = {r.k: r.rank for r in rank_by_value(df, "v").collect()}
    want = {r.k: r.r for r in df.where("v is not null").select(
        "k", F.rank().over(Window.orderBy(F.col("v").desc())).alias("r")).collect()}
    assert {k: v for k, v in got.items() if k != "e7"} == want and got["e7"] is None


def test_top_k_per_group_matches_window(spark):
    rows = [(g, i, (i * 37) % 11) for g in ("a", "b", "c") for i in range(40 if g == "a" else 4)]
    df = spark.createDataFrame(rows, "g string, id bigint, v bigint")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = sorted((r.g, r.rank, r.id) for r in top_k_per_group(df, ["g"], order, 3, buckets=7).collect())
    w = Window.partitionBy("g").orderBy(*order)
    want = sorted((r.g, r.rn, r.id) for r in df.withColumn("rn", F.row_number().over(w)).where("rn <= 3").collect())
    assert got == want


def _sessions_brute(events, gap, use_close):
    out = []
    for user in sorted({u for u, _, _ in events}):
        evs = sorted(((t, c) for u, t, c in events if u == user), key=lambda x: (x[0], x[1]))
        cur = None
        for t, c in evs:
            if cur is not None and (t - cur[1] > gap or cur[3]):
                out.append((user, cur[0], cur[1], cur[2], cur[3]))
                cur = None
            cur = [t, t, 1, False] if cur is None else [cur[0], t, cur[2] + 1, False]
            if use_close and c:
                cur[3] = True
        if cur is not None:
            out.append((user, cur[0], cur[1], cur[2], cur[3]))
    return sorted(out)


@pytest.mark.parametrize("use_close", [False, True])
def test_gap_sessions_across_bucket_boundaries(spark, use_close):
    # Invented events: a long chain of events 6 s apart crosses many 20 s buckets; repeats and
    # close events at equal times exercise the ordering rules.
    secs = [0, 6, 12, 18, 24, 30, 36, 42, 70, 71, 71, 95, 100, 100, 118, 119, 140]
    close = {71, 100}
    events = [(1, s, s in close) for s in secs] + [(2, 5, False), (2, 40, True), (2, 41, False), (1, 71, True)]
    df = spark.createDataFrame([(u, _ts(s), "close" if c else "view") for u, s, c in events],
                               "user_id bigint, event_ts timestamp, event_type string")
    cl = (F.col("event_type") == "close") if use_close else None
    for bucket in (20, 3600):
        got = sorted((r.user_id, int((r.start - _ts(0)).total_seconds()), int((r.end - _ts(0)).total_seconds()),
                      r.events, bool(r.closed))
                     for r in gap_sessions(df, "user_id", "event_ts", 10, close=cl, bucket_seconds=bucket).collect())
        assert got == _sessions_brute(events, 10, use_close), bucket


def test_asof_last_with_small_buckets_matches_brute_force(spark):
    views = [(1, 0, "/a"), (1, 0, "/b"), (1, 50, "/c"), (1, 130, "/d"), (2, 10, "/x")]
    probes = [(1, 0), (1, 49), (1, 129), (1, 500), (1, 500), (2, 5), (3, 7)]
    v = spark.createDataFrame([(u, _ts(s), url) for u, s, url in views], "user_id bigint, event_ts timestamp, url string")
    p = spark.createDataFrame([(u, _ts(s)) for u, s in probes], "user_id bigint, event_ts timestamp")
    want = []
    for u, s in probes:
        cands = [(t, url) for uu, t, url in views if uu == u and t <= s]
        want.append((u, s, max(cands)[1] if cands else None))
    for bucket in (20, 3600):
        got = sorted((r.user_id, int((r.event_ts - _ts(0)).total_seconds()), r.last_value)
                     for r in asof_last(p, v, "user_id", "event_ts", "url", bucket_seconds=bucket).collect())
        assert got == sorted(want, key=lambda x: (x[0], x[1], x[2] or ""))


def test_publish_rejects_duplicate_names(spark, tmp_folder):
    df = spark.range(3)
    with pytest.raises(ValueError):
        publish_reports([("a", df), ("a", df)], tmp_folder)


def test_csv_extract_keeps_null_empty_and_quotes(spark, tmp_folder):
    # Invented values with embedded quotes and line breaks, an empty string and a NULL.
    df = spark.createDataFrame([("all", None, 3), ('say "hi"', "", 2), ("x", "y, z", None), ("two\nlines", "a\r\nb", 1)],
                               "dimension string, value string, students bigint")
    path = os.path.join(tmp_folder, "extract")
    export_report_csv(df, path)
    back = read_report_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    assert '"all",,"3"' in text and '"say ""hi""","","2"' in text


def test_upsert_is_idempotent_and_prefix_safe(spark, odd_dir, tmp_folder):
    from strata.plans.quakes import feed_fingerprint, read_quake_feed
    feed = read_quake_feed(spark, odd_dir)
    whole = quake_upsert_by_id(spark, feed, os.path.join(tmp_folder, "whole"), feed_fingerprint(feed))
    again = quake_upsert_by_id(spark, feed, os.path.join(tmp_folder, "whole"), feed_fingerprint(feed))
    assert len(os.listdir(os.path.join(tmp_folder, "whole"))) == 1  # a known batch writes nothing
    assert whole.exceptAll(again).count() == 0 and again.exceptAll(whole).count() == 0
    # The same log applied as two batches, the first one applied twice.
    split = os.path.join(tmp_folder, "split")
    first = feed.where(F.col("_metadata.row_index") < 10000)
    quake_upsert_by_id(spark, first, split, batch=0)
    quake_upsert_by_id(spark, first, split, batch=0)
    staged = quake_upsert_by_id(spark, feed.where(F.col("_metadata.row_index") >= 10000), split, batch=1)
    assert staged.exceptAll(whole).count() == 0 and whole.exceptAll(staged).count() == 0


def test_partitioned_write_replaces_only_present_years(spark, odd_dir, tmp_folder):
    from strata.plans.quakes import load_clean_quakes
    quakes = load_clean_quakes(spark, odd_dir)
    path = os.path.join(tmp_folder, "by_year")
    full = quake_partitioned_write(quakes, path)
    assert full.exceptAll(quakes).count() == 0 and quakes.exceptAll(full).count() == 0
    sub = quakes.where(F.col("year") == 2000).limit(3)
    again = quake_partitioned_write(sub, path)
    assert again.where(F.col("year") == 2000).count() == 3
    assert again.where(F.col("year") != 2000).count() == quakes.where(F.col("year") != 2000).count()
    assert again.where(F.col("year").isNull()).count() == quakes.where(F.col("year").isNull()).count()


def test_round_trip_check_detects_a_changed_copy(spark):
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    check_same_rows(src, {"same": src.select("*")})
    with pytest.raises(ValueError):
        check_same_rows(src, {"lost_repeat": src.distinct()})


def test_exact_quantiles_small_large_and_tied_groups(spark):
    import numpy as np
    from strata.operators.distributions import exact_quantiles
    rng = np.random.default_rng(7)
    big = rng.normal(size=5000).round(3)
    rows = [("big", float(x)) for x in big] + [("tiny", v) for v in (1.0, 2.0, 2.0, 10.0, 11.0, 30.0)]
    rows += [("ties", 5.0)] * 50 + [("ties", 6.0)] * 3 + [("one", 4.0), ("nul", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    # accuracy 1000 makes the 5000-row group take the sketch-bracketed path.
    got = {r.g: r for r in exact_quantiles(df, "g", "v", probs, [f"q{i}" for i in range(6)]).collect()}
    for g in ("big", "tiny", "ties", "one"):
        xs = np.array([v for k, v in rows if k == g and v is not None])
        for i, p in enumerate(probs):
            assert abs(got[g][f"q{i}"] - np.quantile(xs, p)) < 1e-9, (g, p)
    assert "nul" not in got


def test_connected_components_on_a_scrambled_chain(spark):
    from strata.operators.graphs import connected_components
    # Invented graph: a 12-vertex chain in scrambled id order, a cycle, and a pair.
    order = [107, 103, 111, 101, 109, 105, 112, 102, 110, 104, 108, 106]
    chain = list(zip(order, order[1:]))
    edges = chain + [(1, 2), (2, 3), (3, 1), (50, 60)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint").withColumn("weight", F.lit(1.0))
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert all(got[v] == 101 for v in order)
    assert got[1] == got[2] == got[3] == 1 and got[50] == got[60] == 50


def test_a_replaced_feed_leaves_nothing_behind(spark, small_dir, tmp_folder):
    feed, table = os.path.join(tmp_folder, "feed"), os.path.join(tmp_folder, "merged")
    rows = quakes.read_quake_feed(spark, small_dir)
    ids = [r.id for r in rows.select("id").distinct().orderBy("id").limit(50).collect()]

    def merged(wanted, mode):
        rows.where(rows["id"].isin(wanted)).coalesce(1).write.mode(mode).parquet(feed)
        raw = spark.read.parquet(feed)
        return {r.id for r in quakes.quake_upsert_by_id(spark, raw, table, quakes.feed_fingerprint(raw)).collect()}

    assert merged(ids[:30], "overwrite") == set(ids[:30])
    assert merged(ids[30:], "append") == set(ids)  # a growing feed is merged
    assert merged(ids[5:15], "overwrite") == set(ids[5:15])


@pytest.mark.parametrize("links", [0, 14])
def test_closure_of_random_graphs_matches_brute_force(spark, links):
    import random
    rng = random.Random(links)
    edges = {(rng.randrange(10), rng.randrange(10)) for _ in range(links)}
    reached = set(edges)
    while further := {(a, d) for a, b in reached for c, d in edges if b == c} - reached:
        reached |= further
    got = graphs.transitive_closure(spark.createDataFrame(sorted(edges), "src bigint, dst bigint"), block=4).collect()
    assert sorted(map(tuple, got)) == sorted(reached)


def test_closure_of_a_cycle_stores_no_pairs_of_its_vertices(spark, monkeypatch):
    rows, store = [], graphs._checkpoint
    monkeypatch.setattr(graphs, "_checkpoint", lambda df: rows.append((kept := store(df)).count()) or kept)
    cycle = spark.createDataFrame([(i, (i + 1) % 5) for i in range(5)], "src bigint, dst bigint")
    assert graphs.transitive_closure(cycle).count() == 25 and max(rows) <= 5


def test_rows_with_nulls_in_different_columns_have_different_fingerprints(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", None)], "x string, y string")
    assert rows.select(*quakes.fingerprint(["x", "y"])).distinct().count() == 4


def test_a_swapped_value_is_found_in_a_copy(spark):
    source = spark.createDataFrame([(1, "a"), (2, "b"), (2, None)], "k int, v string")
    with pytest.raises(ValueError, match="swapped$"):
        check_same_rows(source, {"same": source, "swapped": spark.createDataFrame([(1, "b"), (2, "a"), (2, None)], "k int, v string")})


def test_merged_rows_carry_no_paths(spark, tmp_path):
    spark.createDataFrame([("a", "1"), ("a", "2")], "id string, magnitude string").coalesce(1).write.parquet(str(tmp_path / "feed"))
    raw = spark.read.parquet(str(tmp_path / "feed"))
    feed = raw.select("*", *[F.lit(None).cast("string").alias(c) for c in ("date", "latitude", "longitude", "type", "depth", "magnitude_type")])
    assert quakes.quake_change_log(feed).schema["__seq"].dataType.simpleString() == "bigint"
    assert [r.magnitude for r in quake_upsert_by_id(spark, feed, str(tmp_path / "merged"), "first").collect()] == [2.0]
