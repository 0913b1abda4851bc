"""Vectors of words from their surroundings, and nearest neighbours of many vectors.

A word's vector adds up what stands near it: each neighbour has a place and a sign that follow from its hash, so vectors have the same size for any vocabulary
and are sums that Spark combines before it shuffles.  Nearest neighbours are sought in blocks of vectors that lie on the same sides of random planes, for
several sets of planes, so the work grows with the number of vectors and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.frames import with_ordinal
from strata.session import checkpoint_root

PLANES = 30


def word_vectors(words: DataFrame, column: str, least: int = 5, reach: int = 2, size: int = 256, seed: int = 42) -> DataFrame:
    """``word, vector`` for each word that occurs at least ``least`` times in the arrays of ``column``.

    A word that often stands within ``reach`` words of it counts by the logarithm of how often, so a few frequent words don't decide alone.
    """
    # Pairs are counted by 64-bit hashes of their words, which are quicker to group and sort than texts; the words join their vectors at the end.
    name = words.select(F.explode(column).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    arrays = words.select(F.transform(column, lambda w: F.when(w.isNotNull(), F.xxhash64(w, F.lit(seed)))).alias("w"))
    # A word beside null stands for an occurrence, a word beside another for a meeting.
    shifted = F.arrays_zip(F.col("w").alias("a"), F.slice("w", F.col("apart") + 1, F.greatest(F.size("w") - F.col("apart"), F.lit(0))).alias("b"))
    two = (arrays.select("w", F.explode(F.sequence(F.lit(0), F.lit(reach))).alias("apart"))
           .select("apart", F.inline(shifted)).where("a IS NOT NULL AND b IS NOT NULL"))
    once = F.array(F.struct(F.col("a").alias("id"), F.lit(None).cast("long").alias("near")))
    twice = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("near")), F.struct(F.col("b").alias("id"), F.col("a").alias("near")))
    counts = two.select(F.inline(F.when(F.col("apart") == 0, once).otherwise(twice))).groupBy("id", "near").agg(F.count("*").alias("n"))
    signed = F.when(F.col("near").bitwiseAND(F.lit(1)) == 0, F.log1p("n")).otherwise(-F.log1p("n"))
    entries = counts.select("id", F.coalesce(F.pmod(F.shiftright("near", 1), F.lit(size)), F.lit(0)).alias("dim"),
                            F.when(F.col("near").isNull(), F.lit(0.0)).otherwise(signed).alias("x"),
                            F.when(F.col("near").isNull(), F.col("n")).otherwise(0).alias("n"))
    vectors = entries.repartition("id").sortWithinPartitions("id").mapInArrow(_add_up(size, least), "id long, vector array<double>")
    return name.select("word", F.xxhash64("word", F.lit(seed)).alias("id")).join(vectors, "id").select("word", "vector")


def _add_up(size: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``id, dim, x, n`` in order of the ids to one vector for each id whose ``n`` add up to ``least``."""
    def rows(ids: pa.Array, vectors: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        kept = n >= least
        flat = pa.array(vectors[kept].ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(kept.sum() + 1) * size, pa.int32()), flat)
        return pa.RecordBatch.from_arrays([ids.filter(pa.array(kept)), lists], ["id", "vector"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the id that the next batch may go on with
        for batch in batches:
            if not batch.num_rows:
                continue
            key, dim, x, n = batch.columns
            begins = np.concatenate([[True], pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)])
            group = np.cumsum(begins) - 1
            ids, count = key.filter(pa.array(begins)), group[-1] + 1
            vectors = np.bincount(group * size + dim.to_numpy(), x.to_numpy(), count * size).reshape(count, size)
            totals = np.bincount(group, n.to_numpy(), count)
            if last and last[0][0] == ids[0]:
                vectors[0] += last[1][0]
                totals[0] += last[2][0]
            elif last:
                yield rows(*last)
            yield rows(ids[:-1], vectors[:-1], totals[:-1])
            last = ids[-1:], vectors[-1:].copy(), totals[-1:].copy()
        if last:
            yield rows(*last)

    return add_up


def _nearest(best: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("name")
        names = block["name"].to_numpy()
        unit = np.stack(block["vector"].to_numpy())
        unit = unit / np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)
        cosine = np.clip(unit @ unit.T, -1, 1)
        np.fill_diagonal(cosine, -2)
        count = min(best, len(names) - 1)
        every = np.arange(len(names))
        near, similarity = np.empty((len(names), count), dtype=int), np.empty((len(names), count))
        for i in range(count):  # a few searches for the largest are faster than sorting whole rows
            near[:, i] = cosine.argmax(axis=1)
            similarity[:, i] = cosine[every, near[:, i]]
            cosine[every, near[:, i]] = -3
        return pd.DataFrame({"name": np.repeat(names, count), "neighbour": names[near].ravel(), "similarity": similarity.ravel()})

    return compare


def _sides(seed: int, turns: int) -> Callable[[str], Column]:
    """A column function: vector to the sides of random planes that it lies on, one bit each, for each of ``turns`` sets of planes."""
    @F.pandas_udf("array<long>")
    def sides(column: pd.Series) -> pd.Series:
        if not len(column):
            return pd.Series([], dtype=object)
        values = np.stack(column.to_numpy())
        planes = np.concatenate([np.random.default_rng((seed, turn)).normal(size=(values.shape[1], PLANES)) for turn in range(turns)], axis=1)
        return pd.Series(list((values @ planes > 0).reshape(-1, turns, PLANES) @ (1 << np.arange(PLANES)[::-1])))

    return sides


def nearest_neighbours(vectors: DataFrame, name: str, vector: str, best: int = 5, block: int = 1024, turns: int = 4, seed: int = 42) -> DataFrame:
    """``name, position, neighbour, similarity``: the ``best`` others with the highest cosine found for each vector, from position 1.

    Up to ``2 * block`` vectors are all compared.  Of more, each is compared with its block in ``turns`` orders, so a near one can be missed, but none
    has fewer neighbours than asked while there are enough others.  Names must differ.  A zero vector has cosine 0 to all.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.select(F.col(name).alias("name"), F.col(vector).alias("vector")).checkpoint()
    blocks = max(vectors.count() // block, 1)
    kind = dict(vectors.dtypes)["name"]
    if blocks == 1:
        dealt = vectors.select("name", "vector", F.lit(0).alias("turn"), F.lit(0).alias("block"))
    else:
        # Only names and sides are put in order; the vectors move once to meet their blocks and once into them.
        sides, places = vectors.select("name", _sides(seed, turns)("vector").alias("sides")).checkpoint(), None
        for turn in range(turns):
            placed = with_ordinal(sides.select("name", F.get("sides", F.lit(turn)).alias("side")), [F.col("side"), F.col("name")], "place")
            number: Column = F.least(F.floor((F.col("place") - 1) / block), F.lit(blocks - 1))
            placed = placed.select("name", F.lit(turn).alias("turn"), number.alias("block"))
            places = placed if places is None else places.union(placed)
        dealt = vectors.join(places, "name")
    found = dealt.groupBy("turn", "block").applyInPandas(_nearest(best), f"name {kind}, neighbour {kind}, similarity double")
    # A name has at most ``best * turns`` rows here.
    found = found.repartition("name").groupBy("name", "neighbour").agg(F.max("similarity").alias("similarity"))
    order = Window.partitionBy("name").orderBy(F.col("similarity").desc(), F.col("neighbour").asc())
    ranked = found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= best)
    return ranked.select(F.col("name").alias(name), "position", "neighbour", "similarity")
