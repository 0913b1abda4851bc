"""Jobs on values beyond what small tables hold: large counts, wide ids, odd names, other partitionings."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import functions as F

from strata.plans import clickstream, incidents, quakes, roster
from strata.sources.collections import write_partitioned


def test_independence_statistic_with_millions_of_rows(spark):
    """60% against 40%, mirrored: each cell is off by 300,000 from 1,500,000, so the statistic is 4 * 300000^2 / 1500000."""
    cells = spark.createDataFrame([("A", "attack", 1_800_000), ("A", "other", 1_200_000), ("B", "attack", 1_200_000), ("B", "other", 1_800_000)],
                                  "race string, threat_level string, n int")
    rows = cells.select("race", "threat_level", F.explode(F.sequence(F.lit(1), "n"))).drop("col")
    got = incidents.incident_race_threat_test(rows).first()
    assert math.isclose(got.statistic, 240_000, rel_tol=1e-9) and got.degrees_of_freedom == 1


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(5000).select(F.col("id"), (F.col("id") % 7).alias("magnitude_type"))
    rows = rows.union(rows)
    one, many = (quakes.stratified_quake_sample(rows.repartition(n)) for n in (1, 9))
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()
    assert 850 < one.count() < 1150


def test_campus_grid_with_awkward_activity_names(spark):
    rows = spark.createDataFrame([("X", "Stage"), ("X", "stage"), ("Y", "a.b"), ("Y", "a.b")], "campus string, activite string")
    got = {(r.campus, r.activite): r.students for r in roster.campus_activity_grid(rows).collect()}
    assert got == {("X", "Stage"): 1, ("X", "stage"): 1, ("X", "a.b"): 0, ("Y", "Stage"): 0, ("Y", "stage"): 0, ("Y", "a.b"): 2}


def test_recommendations_for_wide_user_ids(spark):
    t = datetime.datetime(2024, 3, 1)
    rows = [(t, 2**40 + u, "view", f"/{(u + k) % 6}") for u in range(8) for k in range(3)]
    got = clickstream.url_recommendations(spark.createDataFrame(rows, "event_ts timestamp, user_id long, event_type string, url string"), k=2)
    assert {r.user_id for r in got.collect()} == {2**40 + u for u in range(8)}


def test_visitor_profile_maps(spark):
    t = [datetime.datetime(2024, 3, 1, 0, 0, s) for s in range(4)]
    rows = [(t[1], 7, "view", "/a/b?c"), (t[0], 7, "view", "/a?x"), (t[3], 7, "close", "/"), (t[3], 7, None, None), (t[2], None, "view", "/b")]
    views = spark.createDataFrame(rows, "event_ts timestamp, user_id long, event_type string, url string")
    got = {r.user_id: r for r in clickstream.visitor_profiles(views).collect()}
    assert got[7].asDict() == {"user_id": 7, "first_seen": t[0], "last_seen": t[3], "events": 4,
                               "by_type": {"view": 2, "close": 1}, "by_section": {"a": 2, "": 2}}
    assert got[None].events == 1 and got[None].by_section == {"b": 1}


def test_partitioned_write_keeps_the_number_of_files_small(spark, tmp_folder):
    rows = spark.range(0, 4000, 1, 40).select("id", (F.col("id") % 5).alias("year"))
    back = spark.read.parquet(write_partitioned(rows, f"{tmp_folder}/t", ["year"]))
    assert back.count() == 4000 and len(back.inputFiles()) == 5


def test_quakes_are_dealt_by_id_before_they_are_sorted(spark, capsys):
    """Sorting within whole parts of files takes memory that grows with these parts."""
    merged = spark.createDataFrame([], "id string, date string, type string, latitude double, longitude double, depth double, magnitude double, magnitude_type string")
    recent = spark.range(3).selectExpr("string(id % 2) id", "'2017-01-0' || id || 'T00:00:00Z' time", "'quake' type", "'1' latitude", "'2' longitude", "'3' depth", "'4' mag", "'ml' mag_type")
    found = quakes.quake_catalogue(merged, recent)
    found.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.rindex("partial_first") < plan.rindex("Exchange")
    assert sorted(r.id for r in found.collect()) == ["0", "1"]
