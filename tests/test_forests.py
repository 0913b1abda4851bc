"""Forests grown from sums per cell, against plain versions over the rows."""

from __future__ import annotations

import numpy as np
import pytest

from strata.operators import forests


def test_cells_add_up_to_the_rows_and_do_not_grow_with_them(spark):
    rng = np.random.default_rng(1)
    a, b = rng.uniform(-5, 5, 4000), rng.integers(0, 3, 4000).astype(float)
    y = np.where(a > 0, 2.0, 1.0) + b
    once = spark.createDataFrame([*zip(a.tolist(), b.tolist(), y.tolist())], "a double, b double, y double")
    for train, copies in ((once, 1), (once.union(once).union(once), 3)):
        bins = forests.feature_bins(train, ["a", "b"], 8)
        cells = forests.cell_sums(train, bins, "y", trees=2, folds=3).toPandas()
        assert len(cells) <= 3 * 8 * 4
        assert cells.rows.sum() == 4000 * copies and cells.total.sum() == pytest.approx(y.sum() * copies)
        assert cells.squares.sum() == pytest.approx((y ** 2).sum() * copies)
        assert cells.weight_0.sum() == pytest.approx(4000 * copies, rel=0.1) and (cells.weight_0 != cells.weight_1).any()
    model = forests.fit_forest(once, ["a", "b"], "y", trees=10, depth=7)
    got = model.transform(once).toPandas()
    assert np.sqrt(((got.prediction - got.y) ** 2).mean()) < 0.25 * y.std()


def test_errors_from_cells_are_those_of_the_rows(spark):
    rows = [(float(i % 40), float(i % 7), float(i % 5 + i % 40)) for i in range(2000)]
    train = spark.createDataFrame(rows, "a double, b double, y double")
    bins = forests.feature_bins(train, ["a", "b"])
    cells = forests.with_cell_vector(forests.cell_sums(train, bins, "y", 3), bins)
    trees = forests.grow_trees(cells, 3, 4)
    got = forests.forest_errors(cells, trees, [1, 3])
    for n in (1, 3):
        each = forests.forest_model(bins, trees[:n]).transform(train).toPandas()
        assert got[n] == pytest.approx(np.sqrt(((each.prediction - each.y) ** 2).mean()))
