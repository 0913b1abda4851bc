"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Nobody confirms that a text is harmless, so the classifier learns from positive
and unlabelled examples.  The unlabelled texts hold a share of toxic ones (the
class prior); the risk of calling them negative is corrected by that share, and
the corrected term is kept from going below zero, which is what stops such a
classifier from memorising its positives (non-negative positive-unlabelled
learning).

Texts are seen as sets of word beginnings and whole words, hashed to a fixed
range.  The fit uses a bounded, hash-chosen sample; the scores cover all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from strata.llm import texts
from strata.sources.tables import read_table

HASH_BITS = 22
PREFIX_BYTES = (4, 5, 6, 7, 8)
#: A feature counts anew when a text repeats it so many times: some word stems are telling only in number.
REPEATS = (1, 2, 3, 5, 8)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the items (a hashed feature with its repeat level, ascending) that count; others weigh nothing."""

    items: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, features)``: hashed whole words and word beginnings of a chunk of texts, repeats included."""
    starts, ends, bounds = texts.word_spans(data, offsets)
    rows = texts.rows_of(bounds)
    shift = np.uint64(64 - HASH_BITS)
    out_rows, out = [rows], [texts.word_hashes(data, starts, ends) >> shift]
    value, at = np.zeros(len(starts), np.uint64), np.arange(len(starts))
    for size in range(1, max(PREFIX_BYTES) + 1):
        long_enough = starts[at] + size <= ends[at]
        at, value = at[long_enough], value[long_enough]
        value = value * np.uint64(257) + texts.LOWER[data[starts[at] + size - 1]] + np.uint64(1)
        if size in PREFIX_BYTES:
            out_rows.append(rows[at])
            out.append(texts.mix(value + np.uint64(size << 56)) >> shift)
    return np.concatenate(out_rows), np.concatenate(out).astype(np.int64)


def repeat_levels(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, items)``: each feature of a text, once for every one of REPEATS that its count reaches."""
    keys, counts = np.unique(rows << HASH_BITS | features, return_counts=True)
    levels = [keys[counts >= least] << 3 | level for level, least in enumerate(REPEATS)]
    items = np.sort(np.concatenate(levels))
    return items >> HASH_BITS + 3, items & (1 << HASH_BITS + 3) - 1


@F.arrow_udf(ArrayType(IntegerType()))
def _item_sets(column: pa.Array) -> pa.Array:
    """The items of each text."""
    found = []
    for first, last, data, offsets in texts.chunks(column):
        rows, items = repeat_levels(*text_features(data, offsets))
        found += np.split(items.astype(np.int32), np.searchsorted(rows, np.arange(1, last - first)))
    return pa.array(found, pa.list_(pa.int32()))


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                            steps: int = 400, rate: float = 0.1, penalty: float = 1e-3,
                            evidence: float = 5.0) -> ToxicityModel:
    """Fit logistic weights by the non-negative positive-unlabelled risk.

    Items are kept when they are more frequent among the positives than
    among the unlabelled by ``evidence`` standard errors.
    """
    prior = min(max(prior, 1e-4), 0.9)
    n_pos, n_unl = len(positive), len(unlabelled)
    if not n_pos or not n_unl:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(prior / (1 - prior))))
    seen, in_pos = np.unique(np.concatenate(positive), return_counts=True)

    def places(rows: list[np.ndarray], kept: np.ndarray, texts_at_once: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(rows, places in kept)`` of the items that are in kept, some texts at a time."""
        for start in range(0, len(rows) if len(kept) else 0, texts_at_once):
            part = rows[start:start + texts_at_once]
            row, item = np.repeat(np.arange(start, start + len(part)), [len(r) for r in part]), np.concatenate(part)
            at = np.searchsorted(kept, item).clip(max=len(kept) - 1)
            known = kept[at] == item
            yield row[known], at[known]

    def sparse(rows: list[np.ndarray], kept: np.ndarray) -> list[np.ndarray]:
        return [np.concatenate(x) for x in zip((np.empty(0, np.int64),) * 2, *places(rows, kept), strict=True)]

    in_unl = np.zeros(len(seen), np.int64)
    for _, at in places(unlabelled, seen):
        np.add.at(in_unl, at, 1)
    pooled = (in_pos + in_unl) / (n_pos + n_unl)
    error = np.sqrt(pooled * (1 - pooled) * (1 / n_pos + 1 / n_unl)) + 1e-12
    kept = seen[in_pos / n_pos - in_unl / n_unl > evidence * error]
    (pr, pc), (ur, uc) = sparse(positive, kept), sparse(unlabelled, kept)
    weights, bias = np.zeros(len(kept)), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        p = bias + np.bincount(pr, weights[pc], n_pos)
        u = bias + np.bincount(ur, weights[uc], n_unl)
        p_one, u_one = 1 / (1 + np.exp(-p)), 1 / (1 + np.exp(-u))
        # logistic losses: log(1 + exp(-z)) for label 1, log(1 + exp(z)) for label 0
        negative_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        to_p, to_u = prior * (p_one - 1) / n_pos, np.zeros(n_unl)
        if negative_risk >= 0:
            to_p, to_u = to_p - prior * p_one / n_pos, u_one / n_unl
        else:  # the corrected term went below zero: step back up along it alone
            to_p, to_u = prior * p_one / n_pos, -u_one / n_unl
        grad = np.append(np.bincount(pc, to_p[pr], len(kept)) + np.bincount(uc, to_u[ur], len(kept))
                         + penalty * weights, to_p.sum() + to_u.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(kept, weights, float(bias))


def train_toxicity_model(docs: DataFrame, confirmed: DataFrame, prior: float, max_positive: int = 3000,
                         max_unlabelled: int = 8000) -> ToxicityModel:
    """Fit on at most ``max_positive`` confirmed toxic and about ``max_unlabelled`` unlabelled texts.

    ``docs`` has ``doc_id`` and ``text``; ``confirmed`` has the ``doc_id`` of toxic texts.  Both samples
    are chosen by a hash of their content, so reruns agree.  Without any confirmed text every score is
    the prior.
    """
    docs = docs.select("doc_id", "text")
    chosen = (confirmed.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_positive))
    share = min(1.0, max_unlabelled / max(1, docs.count()))
    rows = {
        "positive": docs.join(F.broadcast(chosen), "doc_id"),  # at most max_positive ids
        "unlabelled": docs.where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000)),
    }
    sets = {}
    for kind, df in rows.items():
        found = df.dropDuplicates(["text"]).select(_item_sets("text").alias("f")).toArrow()["f"]
        sets[kind] = [x.values.to_numpy() for x in found if x.values is not None]
    return fit_positive_unlabelled(sets["positive"], sets["unlabelled"], prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) for every whole text; null and empty texts get the bias alone.

    An existing column of that name is replaced; all other columns and all rows stay.
    """
    kept, weights, bias = model.items, model.weights, model.bias

    @F.arrow_udf(DoubleType())
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        useful = np.zeros(1 << HASH_BITS, bool)
        useful[kept >> 3] = True
        for column in batches:
            out = np.empty(len(column))
            for first, last, data, offsets in texts.chunks(column):
                rows, found = text_features(data, offsets)
                rows, items = repeat_levels(rows[useful[found]], found[useful[found]])
                at = np.searchsorted(kept, items).clip(max=max(len(kept) - 1, 0))
                known = kept[at] == items if len(kept) else np.zeros(0, bool)
                total = bias + np.bincount(rows[known], weights[at[known]], last - first)
                out[first:last] = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pa.array(out)

    return docs.withColumn(score, scored(F.col(text)))


def learn_from(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit from a label table (``doc_id``, ``toxic``): its toxic share is the class prior.

    A document with several labels counts as toxic if one of them says so; null labels are ignored.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0]
    return train_toxicity_model(docs, known.where("toxic = 1"), float(prior or 0.0))


def held_out(modulus: int, remainder: int):
    """Rows kept for evaluation: crc32 of the document id as text, modulo ``modulus``, is ``remainder``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score of every document, from a model that never saw a quarter of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = learn_from(docs.where(~held_out(4, 2)), labels.where(~held_out(4, 2)))
    scored = score_toxicity(docs.select("doc_id", "text"), model, score="score")
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
