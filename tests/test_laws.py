"""Approximate, learned and statistical queries checked by their laws or by brute force."""

from __future__ import annotations

import heapq
import math
import os

import numpy as np
import pyarrow.parquet as pq

from strata.plans import clickstream, players, quakes
from strata.plans.profiles import load_students


def test_magnitude_profile_is_within_its_error_bounds(spark, mid_dir):
    got = quakes.quake_magnitude_profile_job(spark, mid_dir).first()
    clean = quakes.load_clean_quakes(spark, mid_dir)
    exact_ids = clean.where("id is not null").select("id").distinct().count()
    assert got.rows == clean.count()
    assert abs(got.distinct_ids - exact_ids) <= 0.05 * exact_ids
    mags = sorted(r[0] for r in clean.where("magnitude is not null").select("magnitude").collect())
    n = len(mags)
    for p, v in ((0.5, got.p50_magnitude), (0.9, got.p90_magnitude)):
        lo, hi = np.searchsorted(mags, v, "left"), np.searchsorted(mags, v, "right")
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_depth_density_matches_exact_kernel_sums(spark, small_dir):
    dens = quakes.depth_density_job(spark, small_dir).toPandas()
    clean = quakes.load_clean_quakes(spark, small_dir).where("depth is not null").select("type", "depth").toPandas()
    groups = {t: g["depth"].to_numpy() for t, g in clean.groupby("type", dropna=False)}
    assert set(dens["type"]) <= set(groups)
    for t, sub in dens.groupby("type"):
        x = groups[t]
        assert len(sub) == 512
        n = len(x)
        sd = x.std(ddof=1)
        q1, q3 = np.quantile(x, [0.25, 0.75])
        lo = min(sd, (q3 - q1) / 1.34) or sd
        h = 0.9 * lo * n ** -0.2
        for _, row in sub.iloc[::37].iterrows():
            exact = np.exp(-0.5 * ((row["depth"] - x) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
            assert abs(row["density"] - exact) <= max(1e-6, 0.01 * exact)


def test_smoothed_trend_matches_direct_local_fit(spark, small_dir):
    sm = quakes.smooth_magnitude_trend_job(spark, small_dir).toPandas()
    data = quakes.load_clean_quakes(spark, small_dir).where("depth is not null and magnitude is not null") \
        .select("magnitude_type", "depth", "magnitude").toPandas()
    for t, sub in sm.groupby("magnitude_type"):
        g = data[data["magnitude_type"] == t]
        x, y = g["depth"].to_numpy(), g["magnitude"].to_numpy()
        bw = 0.25 * (x.max() - x.min())
        for _, row in sub.iloc[::17].iterrows():
            u = x - row["depth"]
            w = np.where(np.abs(u) < bw, (1 - (np.abs(u) / bw) ** 3) ** 3, 0.0)
            s0, s1, s2 = w.sum(), (w * u).sum(), (w * u * u).sum()
            t0, t1 = (w * y).sum(), (w * u * y).sum()
            det = s0 * s2 - s1 * s1
            want = (s2 * t0 - s1 * t1) / det if abs(det) > 1e-12 * s0 * s2 else t0 / s0
            assert math.isclose(row["smoothed_magnitude"], want, rel_tol=1e-6, abs_tol=1e-9)


def test_stratified_sample_bounds_and_repeatability(spark, mid_dir):
    clean = quakes.load_clean_quakes(spark, mid_dir)
    a = quakes.stratified_quake_sample(clean)
    b = quakes.stratified_quake_sample(clean)
    assert a.exceptAll(b).count() == 0 and a.exceptAll(clean).count() == 0
    full = {r[0]: r[1] for r in clean.groupBy("magnitude_type").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("magnitude_type").count().collect()}
    for t, n in full.items():
        k = kept.get(t, 0)
        assert 0.1 * n - 4 * math.sqrt(0.09 * n) - 1 <= k <= 0.1 * n + 4 * math.sqrt(0.09 * n) + 1


def test_recommendations_laws(spark, small_dir):
    out = clickstream.url_recommendations_job(spark, small_dir).toPandas()
    views = spark.read.parquet(os.path.join(small_dir, "page_views.parquet")).toPandas()
    assert set(out["user_id"]) == set(views["user_id"])
    assert set(out["url"]) <= set(views["url"])
    for _, g in out.groupby("user_id"):
        g = g.sort_values("position")
        assert list(g["position"]) == list(range(1, len(g) + 1)) and g["url"].is_unique
        assert (np.diff(g["score"].to_numpy()) <= 1e-9).all()


def test_panel_cells_pivot_back_to_distinct_rows(spark, small_dir):
    stats = spark.read.parquet(os.path.join(small_dir, "player_stats.parquet"))
    back = players.panel_to_wide(players.load_cells(spark, small_dir))
    distinct = stats.dropDuplicates(["player_id", "measure"])
    assert sorted(back.collect(), key=str) == sorted(distinct.select(*back.columns).collect(), key=str)
