"""Quakes inside districts, revenue forecasts and returning visitors on small tables made up for these tests."""

from __future__ import annotations

import random

from strata.plans.clickstream import visitor_retention
from strata.plans.ledger import revenue_forecast, revenue_forecast_job
from strata.plans.maps import points_in_districts


def ring(district, polygon, number, corners, hole=False):
    return [(district, polygon, number, i + 1, float(x), float(y), hole) for i, (x, y) in enumerate(corners)]


def square(low, high):
    return [(low, low), (high, low), (high, high), (low, high)]


def test_points_in_rings_with_holes_and_islands(spark):
    schema = "district_id bigint, polygon int, ring int, seq int, lon double, lat double, is_hole boolean"
    island = square(4, 6)
    rings = [(1, 1, 1, square(-10, 10), False), (1, 1, 2, square(2, 8), True), (1, 2, 1, island, False), (2, 1, 1, [(0, 0), (20, 0), (0, 20)], False)]
    points = [(random.Random(i).uniform(-12, 21), random.Random(-i - 1).uniform(-12, 21)) for i in range(600)]

    def expected(x, y):
        def inside(a, b):
            return a < x < b and a < y < b
        return [1] * ((inside(-10, 10) and not inside(2, 8)) or inside(4, 6)) + [2] * (x > 0 and y > 0 and x + y < 20)

    places = spark.createDataFrame(points, "lon double, lat double")
    for turn, step in ((0, 1), (2, -1)):  # other first corners and directions
        vertices = [v for d, p, r, c, hole in rings for v in ring(d, p, r, (c[turn:] + c[:turn])[::step], hole)]
        got = {}
        for row in points_in_districts(places, spark.createDataFrame(vertices, schema)).collect():
            got.setdefault((row.lon, row.lat), []).append(row.district_id)
        assert {k: sorted(v) for k, v in got.items()} == {p: expected(*p) for p in points if expected(*p)}


def test_forecast_beats_the_year_before(spark, mid_dir):
    rows = revenue_forecast_job(spark, mid_dir).toPandas()
    assert (rows.groupby("unit_id").month.nunique() == 12).all() and rows.forecast.notna().all() and not rows.duplicated(["unit_id", "month"]).any()
    before = spark.read.parquet(f"{mid_dir}/ledger_months.parquet").where("year = 2022").dropDuplicates(["unit_id", "month"]).toPandas()
    both = rows.merge(before, on=["unit_id", "month"], suffixes=("", "_before")).dropna(subset=["revenue", "revenue_before"])
    assert (both.forecast - both.revenue).abs().sum() < 0.95 * (both.revenue_before - both.revenue).abs().sum()


def test_forecast_sees_only_earlier_years_and_fills_gaps(spark):
    past = [(1, 2021, 1, 10.0), (1, 2022, 1, 10.0), (2, 2022, 5, 0.0), (3, 2022, 1, None)]
    schema = "unit_id bigint, year int, month int, revenue double"
    answers = []
    for later in (1.0, 1e9):
        rows = revenue_forecast(spark.createDataFrame([*past, (1, 2023, 1, later), (4, 2023, 1, later)], schema)).collect()
        assert {(r.unit_id, r.month) for r in rows} == {(u, m) for u in (1, 2) for m in range(1, 13)}
        assert {(r.unit_id, r.month, r.revenue) for r in rows if r.revenue is not None} == {(1, 1, later)}
        answers.append({(r.unit_id, r.month): r.forecast for r in rows})
    assert answers[0] == answers[1] and answers[0][1, 1] == 10.0 and answers[0][2, 7] == 0.0


def test_visitors_return(spark):
    views = spark.sql("""SELECT user, timestamp(at) AS event_ts FROM VALUES (1, '2024-01-01 23:59:59'), (1, '2024-01-02 00:00:00'), (1, '2024-01-02 00:00:00'),
                         (2, '2024-01-01 05:00:00'), (3, '2024-01-02 05:00:00'), (3, '2024-02-02 05:00:00'), (4, null) t(user, at)""")
    rows = visitor_retention(views.withColumnRenamed("user", "user_id")).collect()
    assert sorted((str(r.first_day), r.days_later, r.cohort, r.visitors, r.share) for r in rows) == [
        ("2024-01-01", 0, 2, 2, 1.0), ("2024-01-01", 1, 2, 1, 0.5), ("2024-01-02", 0, 1, 1, 1.0), ("2024-01-02", 31, 1, 1, 1.0)]


def test_points_are_located_without_a_shuffle_after_the_join(spark):
    square = [(1, "a", 1, 1, i, lon, lat, False) for i, (lon, lat) in enumerate([(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)], 1)]
    vertices = spark.createDataFrame(square, "district_id bigint, dist_name string, polygon int, ring int, seq int, lon double, lat double, is_hole boolean")
    located = points_in_districts(spark.createDataFrame([(0.5, 0.5), (1.5, 0.5)], "lon double, lat double"), vertices)
    assert [tuple(r) for r in located.collect()] == [(0.5, 0.5, 1)]
    plan = located._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan.split("Join")[0]
