"""Language identification with a convolutional network over bytes.

Texts are cut into windows of fixed length.  Filters of several widths slide
over the embedded bytes of a window, each filter keeps its strongest response,
and a softmax layer turns these into languages.  A text gets the mean over all
its windows.  Training and inference are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from strata.llm import texts
from strata.llm.toxicity import held_out
from strata.sources.tables import read_table

WINDOW, WIDTHS, FILTERS, EMBEDDING = 128, (2, 3, 4), 8, 8
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages and the network's arrays; byte 0 pads windows and stays all zero."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.filter_bias, self.output, self.output_bias]


def new_model(languages: list[str], seed: int = 3) -> LanguageModel:
    """Random weights; narrow filters have zeros in the places that they don't see."""
    rng, n = np.random.default_rng(seed), FILTERS * len(WIDTHS)
    embedding = rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)
    embedding[0] = 0
    filters = rng.normal(0, 0.3, (max(WIDTHS) * EMBEDDING, n)).astype(np.float32) * seen_places()
    return LanguageModel(languages, embedding, filters, np.zeros(n, np.float32),
                         rng.normal(0, 0.1, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))


def seen_places() -> np.ndarray:
    """1 where a filter may have a weight."""
    widths = np.repeat(WIDTHS, FILTERS)
    return (np.arange(max(WIDTHS) * EMBEDDING)[:, None] < widths * EMBEDDING).astype(np.float32)


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(windows, rows)``: all windows of all texts, the last one of each padded with zeros."""
    count = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(count)), count)
    start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < offsets[row + 1][:, None], data[np.minimum(at, max(len(data) - 1, 0))], 0).astype(np.uint8), row


def responses(model: LanguageModel, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(pooled, place, patches)``: each filter's strongest response in each window and where it is."""
    reach = WINDOW - max(WIDTHS) + 1
    seen = model.embedding[windows]
    patches = np.concatenate([seen[:, k:k + reach] for k in range(max(WIDTHS))], axis=2)
    out = (patches.reshape(-1, patches.shape[2]) @ model.filters).reshape(len(windows), reach, -1)
    place = out.argmax(1) if len(windows) <= 256 else np.empty(0, int)  # only training needs the places
    return np.maximum(out.max(1) + model.filter_bias, 0), place, patches


def probabilities(model: LanguageModel, pooled: np.ndarray) -> np.ndarray:
    z = pooled @ model.output + model.output_bias
    z = np.exp(z - z.max(1, keepdims=True))
    return z / z.sum(1, keepdims=True)


def fit_languages(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 64,
                  rate: float = 0.005, seed: int = 3) -> LanguageModel:
    """Train by Adam on labelled windows; gradients flow through the strongest responses alone."""
    model, rng = new_model(languages, seed), np.random.default_rng(seed)
    mask = seen_places()
    moments = [(np.zeros_like(a), np.zeros_like(a)) for a in model.arrays()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            pooled, place, patches = responses(model, windows[rows])
            error = probabilities(model, pooled)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ model.output.T) * (pooled > 0)
            strongest = patches[np.arange(len(rows))[:, None], place]  # window, filter, patch
            to_bytes = (back[:, :, None] * model.filters.T).reshape(-1, EMBEDDING)
            letters = windows[rows][np.arange(len(rows))[:, None, None], place[:, :, None] + np.arange(max(WIDTHS))].ravel()
            embedding = np.zeros_like(model.embedding)
            np.add.at(embedding, letters, to_bytes)
            embedding[0] = 0
            grads = [embedding, np.einsum("wf,wfp->pf", back, strongest) * mask, back.sum(0), pooled.T @ error, error.sum(0)]
            step += 1
            for array, grad, (mean, square) in zip(model.arrays(), grads, moments, strict=True):
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad ** 2 - square)
                array -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


def train_language_model(docs: DataFrame, rows_each: int = 750, bytes_each: int = 16 << 20, max_windows: int = 12_000) -> LanguageModel | None:
    """Fit on documents with a ``lang``, chosen by a hash; None without any.

    Each language gives all its documents or, if it has more, about ``rows_each`` of them and at most about ``bytes_each`` of text, so rare ones are
    learned on tables of any size.  ``max_windows`` of their windows are used, each language as often as the others.
    """
    known = docs.where("lang IS NOT NULL AND length(text) > 0").select("doc_id", "text", "lang")
    excess = F.greatest(F.count("*") / rows_each, F.sum(F.octet_length("text")) / bytes_each)
    sizes = F.broadcast(known.groupBy("lang").agg(excess.alias("excess")))  # a row for each output of the model
    rows = (known.join(sizes, "lang").where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) * F.col("excess") < 1_000_000)
            .select("text", "lang", F.octet_length("text").alias("size")).toArrow())
    if not rows.num_rows:
        return None
    rows = rows.sort_by([(c, "ascending") for c in ("size", "text", "lang")])  # the same rows in whatever order they came
    languages = sorted(pc.unique(rows["lang"]).to_pylist())
    label = np.searchsorted(languages, rows["lang"].to_pylist())
    found = [(w, label[first + row]) for first, _, data, offsets in texts.chunks(rows["text"].combine_chunks())
             for w, row in [windows_of(data, offsets)]]
    windows, labels = (np.concatenate(x) for x in zip(*found, strict=True))
    rng, each = np.random.default_rng(5), max_windows // len(languages)
    chosen = np.concatenate([rng.choice(np.flatnonzero(labels == k), each) for k in range(len(languages))])
    return fit_languages(windows[chosen], labels[chosen], languages)


def predict_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", to: str = "language") -> DataFrame:
    """Add a struct ``to`` of ``lang`` and ``score`` for every whole text.

    A text that is null or has no letter is UNKNOWN with score 0, and so is every text without a model.
    An existing column of that name is replaced; all other columns and rows stay.
    """
    fields = [StructField("lang", StringType()), StructField("score", DoubleType())]

    @F.arrow_udf(StructType(fields))
    def predicted(column: pa.Array) -> pa.Array:
        letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, score = np.zeros(len(column), int), np.zeros(len(column))
        for first, last, data, offsets in texts.chunks(column) if model else ():
            windows, row = windows_of(data, offsets)
            total = np.zeros((last - first, len(model.languages)))
            for at in range(0, len(windows), 512):
                part = slice(at, at + 512)
                pooled = responses(model, windows[part])[0]
                np.add.at(total, row[part], probabilities(model, pooled))
            total /= np.maximum(total.sum(1, keepdims=True), 1e-12)
            best[first:last], score[first:last] = total.argmax(1), total.max(1).clip(0, 1)
        names = np.array(model.languages if model else [UNKNOWN], object)[best]
        known = letters & bool(model)
        return pa.StructArray.from_arrays([pa.array(np.where(known, names, UNKNOWN), pa.string()), pa.array(np.where(known, score, 0.0))],
                                          names=["lang", "score"])

    return docs.withColumn(to, predicted(F.col(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that never saw a quarter of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = predict_language(docs.drop("lang"), train_language_model(docs.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
