"""Quality scores from a sparse ensemble of readable rules.

Small trees are grown on surface statistics of labelled texts, every path from
a root to a node becomes a rule (a conjunction of comparisons), and a lasso
logistic regression keeps the few rules that matter.  The kept rules are
compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.llm import texts
from strata.llm.toxicity import held_out
from strata.sources.tables import read_table

STATISTICS = ("words", "word_bytes", "upper", "digit", "space", "line_break", "mark", "symbol",
              "distinct_words", "distinct_lines", "longest_word")

#: Byte classes: 0 other letters, 1 A-Z, 2 digits, 3 blanks, 4 line breaks, 5 sentence marks, 6 other ASCII symbols.
_CLASS = np.array([1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 4 if b in (10, 13) else 3 if b <= 32
                   else 5 if chr(b) in ".,;:'\"()-" else 0 if b >= 128 or 97 <= b <= 122 else 6 for b in range(256)])


def _distinct(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Distinct values of each row."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return np.bincount(rows[new], minlength=n)


def chunk_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One line of STATISTICS per text: counts as logarithms or as shares; an empty text has zeros."""
    n, size = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(n), size)
    kinds = np.bincount(row * 7 + _CLASS[data], minlength=n * 7).reshape(n, 7)
    starts, ends, bounds = texts.word_spans(data, offsets)
    words, of = np.diff(bounds), texts.rows_of(bounds)
    longest = np.zeros(n)
    np.maximum.at(longest, of, ends - starts)
    per_byte, per_word = np.maximum(size, 1)[:, None], np.maximum(words, 1)
    # a line's hash: the sum of its word hashes, each turned by its place in the line
    breaks = np.flatnonzero((data == 10) | np.isin(np.arange(len(data)), offsets[1:-1] - 1))
    line = np.searchsorted(breaks, starts)
    hashes = texts.word_hashes(data, starts, ends)
    if len(starts):
        heads = np.flatnonzero(np.diff(line, prepend=-1))
        place = np.arange(len(line)) - np.repeat(heads, np.diff(heads, append=len(line)))
        lines = np.add.reduceat(hashes * (place * 2 + 1).astype(np.uint64), heads)
        n_lines, distinct_lines = np.bincount(of[heads], minlength=n), _distinct(of[heads], lines, n)
    else:
        n_lines = distinct_lines = np.zeros(n)
    return np.column_stack([
        np.log1p(words), (size - kinds[:, 3:].sum(1)) / per_word, kinds[:, 1:] / per_byte,
        _distinct(of, hashes, n) / per_word, distinct_lines / np.maximum(n_lines, 1), longest]).astype(np.float64)


@F.arrow_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def text_statistics(column: pa.Array) -> pa.Array:
    """STATISTICS of each text as a struct."""
    parts = [chunk_statistics(data, offsets) for _, _, data, offsets in texts.chunks(column)]
    values = np.vstack(parts) if parts else np.empty((0, len(STATISTICS)))
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in values.T], names=list(STATISTICS))


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(statistic, above, threshold)`` with its weight."""

    tests: tuple[tuple[int, bool, float], ...]
    weight: float = 0.0

    def holds(self, x: np.ndarray) -> np.ndarray:
        out = np.ones(len(x), bool)
        for column, above, threshold in self.tests:
            out &= (x[:, column] > threshold) == above
        return out

    def column(self, statistics: str) -> Column:
        out = F.lit(True)
        for column, above, threshold in self.tests:
            test = F.col(f"{statistics}.{STATISTICS[column]}") > F.lit(float(threshold))
            out = out & (test if above else ~test)
        return out


def tree_rules(x: np.ndarray, y: np.ndarray, chosen: np.ndarray, depth: int, least: int = 5,
               path: tuple = ()) -> list[tuple]:
    """Paths to all nodes of a tree grown by Gini impurity over the ``chosen`` columns."""
    if not depth or len(y) < 2 * least or y.min() == y.max():
        return []
    best = None
    for column in chosen:
        for threshold in np.unique(np.quantile(x[:, column], np.linspace(0.02, 0.98, 25))):
            right = x[:, column] > threshold
            k = right.sum()
            if k < least or len(y) - k < least:
                continue
            a, b = y[right].mean(), y[~right].mean()
            impurity = k * a * (1 - a) + (len(y) - k) * b * (1 - b)
            if best is None or impurity < best[0]:
                best = impurity, column, float(threshold), right
    if best is None:
        return []
    _, column, threshold, right = best
    out = []
    for side, above in ((right, True), (~right, False)):
        step = (*path, (int(column), above, threshold))
        out += [step, *tree_rules(x[side], y[side], chosen, depth - 1, least, step)]
    return out


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, lasso: float = 2e-3,
              steps: int = 1500, seed: int = 11) -> tuple[float, list[Rule]]:
    """``(bias, rules)``: rules from trees on random rows and columns, weighted by lasso logistic regression."""
    share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    bias, rng = float(np.log(share / (1 - share))), np.random.default_rng(seed)
    found: dict[tuple, None] = {}
    for _ in range(trees if len(y) else 0):
        rows = rng.choice(len(y), min(len(y), 2000))
        columns = rng.choice(x.shape[1], max(2, x.shape[1] // 2), replace=False)
        found |= dict.fromkeys(tree_rules(x[rows], y[rows], columns, depth))
    if not found:
        return bias, []
    rules = [Rule(path) for path in found]
    matrix = np.column_stack([r.holds(x) for r in rules]).astype(np.float64)
    matrix, first = np.unique(matrix, axis=1, return_index=True)  # rules that hold for the same texts count once
    rules = [rules[i] for i in first]
    weights, ahead, momentum = np.zeros(len(rules)), np.zeros(len(rules)), 1.0
    step = 4.0 / max(np.linalg.norm(matrix, 2) ** 2 / len(y), 1e-9)
    for _ in range(steps):  # accelerated proximal gradient; the bias isn't penalised
        error = 1 / (1 + np.exp(-(bias + matrix @ ahead))) - y
        moved = ahead - step * (matrix.T @ error) / len(y)
        bias -= float(error.mean())
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * lasso, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / faster * (new - weights), new, faster
    return bias, [Rule(r.tests, float(w)) for r, w in zip(rules, weights, strict=True) if abs(w) > 1e-6]


def train_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> tuple[float, list[Rule]]:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Null labels are ignored; of several labels of one document the lowest counts.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most max_rows ids
            .select("quality", text_statistics("text").alias("s")).select("quality", "s.*").toPandas())
    return fit_rules(rows[list(STATISTICS)].to_numpy(np.float64), rows["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: tuple[float, list[Rule]], text: str = "text", score: str = "quality_score") -> DataFrame:
    """Add ``score`` (0 to 1, higher: better text) for every whole text.

    Null and empty texts are scored by their statistics, all zero.  An existing column of that name is
    replaced; all other columns and all rows stay.
    """
    bias, rules = model
    held = "__text_statistics"
    total = F.lit(bias)
    for rule in rules:
        total = total + F.when(rule.column(held), F.lit(rule.weight)).otherwise(F.lit(0.0))
    return (docs.withColumn(held, text_statistics(F.col(text)))
            .withColumn(score, F.lit(1.0) / (F.lit(1.0) + F.exp(-total))).drop(held))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Quality score of every document, from rules that never saw a third of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train_quality_rules(docs, labels.where(~held_out(3, 1)))
    scored = score_quality(docs.select("doc_id", "text"), model, score="score")
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
