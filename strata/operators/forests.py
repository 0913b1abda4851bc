"""Regression forests grown from sums over cells instead of rows.

A tree that splits features at the bounds of their bins can't tell rows apart that fall into the same bins.  Where it splits
and what it predicts depends only on the number and the mean label of the rows in each such cell.  So the rows are read once
and added up per cell, with a bootstrap weight for each tree.  Spark ML then grows the trees from the weighted cells, whose
number doesn't depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trees grown at the same time.
AT_ONCE = 8


def feature_bins(train: DataFrame, features: list[str], bins: int = 32, prefix: str = "bin") -> Bucketizer:
    """Cuts each feature into up to ``bins`` bins that hold about as many rows each."""
    bounds = train.approxQuantile(features, [i / bins for i in range(1, bins)], 0.001)
    splits = [[float("-inf"), *(sorted(set(b)) or [0.0]), float("inf")] for b in bounds]
    return Bucketizer(splitsArray=splits, inputCols=features, outputCols=[f"{prefix}_{f}" for f in features], handleInvalid="keep")


def cell_sums(train: DataFrame, bins: Bucketizer, label: str, trees: int, folds: int = 1, seed: int = 42) -> DataFrame:
    """One row per cell and fold: ``rows``, their ``total`` label and its ``squares``, and for each tree ``weight_i`` and ``total_i``.

    Each row falls into one of ``folds`` by chance.  Its weights are how often it is drawn in each tree's bootstrap sample.  A task
    holds one sum per cell, so this is for a few features.
    """
    keys = bins.getOutputCols()
    shape = (folds, *[len(s) for s in bins.getSplitsArray()])  # one bin more than bounds allow, for NaN
    sums = ["rows", "total", "squares", *[f"weight_{t}" for t in range(trees)], *[f"total_{t}" for t in range(trees)]]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng((seed, TaskContext.get().partitionId()))
        found = np.zeros((int(np.prod(shape)), len(sums)))
        for batch in batches:
            if not batch.num_rows:
                continue
            *cell, y = [batch.column(i).to_numpy() for i in range(len(keys) + 1)]
            code = np.ravel_multi_index((rng.integers(folds, size=len(y)), *[c.astype(np.int64) for c in cell]), shape)
            drawn = rng.poisson(1.0, (len(y), trees))
            order = np.argsort(code, kind="stable")
            cells, first = np.unique(code[order], return_index=True)
            values = np.column_stack([np.ones(len(y)), y, y * y, drawn, drawn * y[:, None]])
            found[cells] += np.add.reduceat(values[order], first, axis=0)
        held = np.flatnonzero(found[:, 0])
        for part in np.array_split(held, len(held) // 10_000 + 1):
            fold, *cell = np.unravel_index(part, shape)
            yield pa.RecordBatch.from_arrays([pa.array(fold, pa.int32()), *[pa.array(c, pa.float64()) for c in cell],
                                              *[pa.array(found[part, i]) for i in range(len(sums))]], names=["fold", *keys, *sums])

    schema = ", ".join(["fold int", *[f"`{c}` double" for c in (*keys, *sums)]])
    partial = bins.transform(train).select(*keys, F.col(label).cast("double")).mapInArrow(add_up, schema)
    return partial.groupBy("fold", *keys).agg(*[F.sum(s).alias(s) for s in sums])


def with_cell_vector(cells: DataFrame, bins: Bucketizer) -> DataFrame:
    """Cells of all their folds together, with their bins as the vector ``cell``."""
    keys = bins.getOutputCols()
    whole = cells.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cells.columns if c not in ("fold", *keys)])
    # There are few cells, and growing trees takes many short passes over them.
    return VectorAssembler(inputCols=keys, outputCol="cell").transform(whole).coalesce(4)


def grow_trees(cells: DataFrame, trees: int, depth: int, bins: int = 32, seed: int = 42) -> list[RandomForestRegressionModel]:
    """Trees from the output of ``with_cell_vector``; each split looks at a third of the features, drawn anew."""
    @inheritable_thread_target(cells.sparkSession)
    def grow(t: int) -> RandomForestRegressionModel:
        drawn = cells.where(F.col(f"weight_{t}") > 0).select("cell", F.col(f"weight_{t}").alias("weight"),
                                                            (F.col(f"total_{t}") / F.col(f"weight_{t}")).alias("label"))
        return RandomForestRegressor(featuresCol="cell", labelCol="label", weightCol="weight", predictionCol=f"tree_{t}", numTrees=1,
                                     maxDepth=depth, maxBins=bins + 1, bootstrap=False, featureSubsetStrategy="onethird",
                                     seed=seed + t).fit(drawn)

    with ThreadPool(AT_ONCE) as pool:
        return pool.map(grow, range(trees), chunksize=1)


def forest_errors(cells: DataFrame, grown: list[RandomForestRegressionModel], counts: Iterable[int]) -> dict[int, float]:
    """Root mean squared error over the rows of ``cells`` of the forest of the first ``n`` trees, for each ``n`` of ``counts``."""
    counts, scored = list(counts), cells
    for tree in grown:
        scored = tree.transform(scored)
    off = {n: sum((F.col(tree.getPredictionCol()) for tree in grown[:n]), F.lit(0.0)) / n - F.col("total") / F.col("rows") for n in counts}
    spread = F.greatest(F.col("squares") - F.col("total") ** 2 / F.col("rows"), F.lit(0.0))
    errors = scored.agg(*[F.sqrt(F.sum(spread + F.col("rows") * off[n] ** 2) / F.sum("rows")) for n in counts]).first()
    return dict(zip(counts, errors, strict=True))


def forest_model(bins: Bucketizer, trees: list[RandomForestRegressionModel], prediction: str = "prediction") -> PipelineModel:
    """A model of the original features that predicts the mean of its trees."""
    mean = " + ".join(tree.getPredictionCol() for tree in trees)
    return PipelineModel([bins, VectorAssembler(inputCols=bins.getOutputCols(), outputCol="cell"), *trees,
                          SQLTransformer(statement=f"SELECT *, ({mean}) / {len(trees)} AS {prediction} FROM __THIS__")])


def fit_forest(train: DataFrame, features: list[str], label: str, trees: int = 20, depth: int = 5, bins: int = 32,
               prediction: str = "prediction", seed: int = 42) -> PipelineModel:
    """A random forest of ``label`` on a few numeric features."""
    cuts = feature_bins(train, features, bins)
    cells = with_cell_vector(cell_sums(train, cuts, label, trees, seed=seed), cuts).persist()
    try:
        return forest_model(cuts, grow_trees(cells, trees, depth, bins, seed), prediction)
    finally:
        cells.unpersist()
