"""Topics of documents: distributions over words, learned in rounds from one part of the documents after another.

This is latent Dirichlet allocation by online variational Bayes.  How much of a document belongs to each topic is the limit of a step that is repeated.  The
plain step creeps where topics share many words, so every two steps are drawn out along their direction; the limit is the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts of the documents; a round learns from one.
PARTS = 5
#: Weight of each topic in a document before its words are seen, and the mean change of weights that counts as none.
PRIOR, STILL = 0.02, 1e-3
#: Different words of the documents that are weighed at once, unless one document has more.
TOGETHER = 1 << 18
#: Pairs of steps that are drawn out at most.  Plain ones follow, which always end.
DRAWN_OUT = 1000


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for positive x, by the series for large numbers after six steps up."""
    below = sum(1 / (x + i) for i in range(6))
    y = x + 6
    z = 1 / (y * y)
    return np.exp(np.log(y) - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252)) - below)


def topic_weights(chances: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
    """Words of each topic in each document, plus ``PRIOR``.

    ``chances`` has a row for each topic and a column for each different word of a document, ``counts`` how often the word occurs.
    """
    def step(weights: np.ndarray) -> np.ndarray:
        shares = exp_digamma(weights)
        return PRIOR + shares * np.array([c @ (n / (s @ c)) for c, n, s in zip(chances, counts, shares)])

    found = np.ones((len(chances), len(chances[0])))
    rows, start = np.arange(len(found)), found
    for turn in count():
        one = step(start)
        two = step(one)
        first, bend = one - start, two - 2 * one + start
        moving = np.abs(first).mean(axis=1) >= STILL
        found[rows] = two
        if not moving.any():
            return found
        length = np.sqrt((first ** 2).sum(axis=1) / np.maximum((bend ** 2).sum(axis=1), 1e-300)).clip(1, 1000 if turn < DRAWN_OUT else 1)[:, None]
        ahead = np.maximum(start + 2 * length * first + length ** 2 * bend, PRIOR)
        ahead *= two.sum(axis=1, keepdims=True) / ahead.sum(axis=1, keepdims=True)
        rows, start = rows[moving], ahead[moving]
        chances, counts = ([values[i] for i in np.flatnonzero(moving)] for values in (chances, counts))


def count_words(features: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The different numbers in each row's ``words`` with their counts; other columns stay."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            row = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
            keys, counts = np.unique(row * features + words.flatten().to_numpy(), return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(words) + 1) * features).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (keys % features, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), *lists], names=["doc_id", "part", "words", "counts"])

    return number


def weighed(batch: pa.RecordBatch, likely: np.ndarray) -> Iterator[tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray], np.ndarray]]:
    """Words, chances, counts and topic weights of a few documents at a time."""
    ends = np.cumsum(batch.column("words").value_lengths().to_numpy())
    words, counts = (np.split(batch.column(c).flatten().to_numpy(), ends[:-1]) for c in ("words", "counts"))
    at = 0
    while at < len(ends):
        to = max(at + 1, np.searchsorted(ends, ends[at] + TOGETHER))
        chances, times = [likely.take(w, axis=1) for w in words[at:to]], [n.astype(float) for n in counts[at:to]]
        yield words[at:to], chances, times, topic_weights(chances, times)
        at = to


def learn_topics(counted: DataFrame, topics: int, seed: int, rounds: int, features: int) -> np.ndarray:
    """For each topic the chance of each word, from documents with ``part``, ``words`` and ``counts``."""
    names = [f"t{k}" for k in range(topics)]
    sizes = {r.part: r["count"] for r in counted.groupBy("part").count().collect()}
    weights = np.random.default_rng(seed).gamma(100, 0.01, (topics, features))

    def add_up(likely: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(likely.shape[::-1])
            for batch in batches:
                for words, chances, counts, found in weighed(batch, likely):
                    for w, c, n, s in zip(words, chances, counts, exp_digamma(found)):
                        sums[w] += np.outer(n / (s @ c), s)
            seen = np.flatnonzero(sums.any(axis=1))
            columns = (sums[seen].T * likely[:, seen]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *map(pa.array, columns)], names=["word", *names])

        return add

    # Each task sends one row for each word, so there are as many tasks as the cluster has use for, not as many as the documents have partitions.
    tasks = 2 * counted.sparkSession.sparkContext.defaultParallelism
    for turn in range(rounds):
        part = turn % PARTS
        if part not in sizes:
            continue
        likely = exp_digamma(weights) / exp_digamma(weights.sum(axis=1, keepdims=True))
        sums = (counted.where(F.col("part") == part).coalesce(tasks).mapInArrow(add_up(likely), ", ".join(["word int", *(f"{t} float" for t in names)]))
                .groupBy("word").agg(*[F.sum(t).alias(t) for t in names]).toArrow())
        learned = np.full(weights.shape, 1 / topics)
        learned[:, sums["word"].to_numpy()] += np.stack([sums[t].to_numpy() for t in names]) * (sum(sizes.values()) / sizes[part])
        pace = (11 + turn) ** -0.51
        weights = (1 - pace) * weights + pace * learned
    return exp_digamma(weights) / exp_digamma(weights.sum(axis=1, keepdims=True))


def topic_shares(docs: DataFrame, topics: int, seed: int, rounds: int, features: int) -> DataFrame:
    """``doc_id, shares``: the share of each topic in each document, from its ``words``, which must not be empty.

    Words are hashed to ``features`` numbers.  Every document is learned from in one of ``PARTS`` rounds, which one depends on its ``doc_id`` alone.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    hashed = docs.select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS)).cast("int").alias("part"),
                         F.transform("words", lambda w: F.pmod(F.hash(w), F.lit(features))).alias("words"))
    counted = hashed.mapInArrow(count_words(features), f"doc_id {kind}, part int, words array<int>, counts array<int>")
    kept = counted.repartition("doc_id").persist()  # large files may arrive as few partitions
    try:
        likely = learn_topics(kept, topics, seed, rounds, features)
    finally:
        kept.unpersist()

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.empty((0, topics)), *(w for *_, w in weighed(batch, likely))])
            shares = found / found.sum(axis=1, keepdims=True)
            ends = pa.array(np.arange(len(shares) + 1, dtype=np.int32) * topics)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(shares.ravel()))], names=["doc_id", "shares"])

    return counted.mapInArrow(share, f"doc_id {kind}, shares array<double>")
