"""Benchmark decontamination that sees through changed parameters.

A question leaks even when its numbers, names and units were exchanged.  Both
sides are reduced to templates, in which numbers, names and units are typed
placeholders; windows of template words are hash-joined; and the values in the
placeholders must agree: one value of the item has one value in the document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from strata.llm import texts
from strata.sources.tables import read_table

WINDOW = 5
#: Literal words without which a template says too little to tell one question from another.
LITERALS = 3
#: Words that count as units right after a number.
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "l", "ml", "s", "min", "h", "hours", "minutes", "seconds", "days", "weeks",
         "years", "meters", "metres", "miles", "feet", "inches", "pounds", "dollars", "euros", "cents", "percent", "liters", "litres")
#: Bits of the sketch that lets a task skip windows no benchmark item has; its size is fixed, the join stays exact.
SKETCH_BITS = 1 << 23

LITERAL, NUMBER, NAME, UNIT = range(4)
TEMPLATE, STARTS, WORDS = range(3)
WINDOWS = ArrayType(StructType([StructField("window", LongType()), StructField("view", IntegerType()), StructField("place", IntegerType()),
                                StructField("slots", ArrayType(LongType()))]))
ARROW_WINDOW = pa.struct([("window", pa.int64()), ("view", pa.int32()), ("place", pa.int32()), ("slots", pa.list_(pa.int64()))])


def _hash_words(words: tuple[str, ...]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = texts.word_spans(data, np.array([0, len(data)]))
    return texts.word_hashes(data, starts, ends)


def views(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each text as ``(words, slots, bounds)`` for TEMPLATE, STARTS and WORDS: as two templates, and word for word.

    ``words`` are hashes of template words, ``slots`` of the values in placeholders (0 elsewhere); word for word, both are
    hashes of the words.  A name is a capitalised word within a sentence, in STARTS also at the start of one, where it may
    be a name or not, and so stands alone.  Other neighbouring placeholders of one type are one.
    """
    starts, ends, bounds = texts.word_spans(data, offsets)
    values, row = texts.word_hashes(data, starts, ends), texts.rows_of(bounds)
    if not len(starts):
        return [(values, values, bounds)] * 3
    digits = np.concatenate(([0], np.cumsum((data >= 48) & (data <= 57))))
    back = lambda k: data[np.maximum(starts - k, 0)]
    within = (starts - 2 >= offsets[row]) & (back(1) == 32) & (texts.WORD_BYTE[back(2)] | (back(2) == ord(",")))
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    capital = (first >= 65) & (first <= 90) & (ends - starts > 1) & ((second >= 97) | (ends - starts > 2) & (second >= 128))
    number = digits[ends] - digits[starts] == ends - starts
    after_number = np.zeros(len(starts), bool)
    after_number[1:] = number[:-1] & (row[1:] == row[:-1])
    unit = after_number & np.isin(values, _hash_words(UNITS))
    kinds = (np.select([unit, number, names], [UNIT, NUMBER, NAME], LITERAL) for names in (within & capital, capital))
    return [*(_template(kind, capital & ~within, values, row, bounds) for kind in kinds), (values, values, bounds)]


def _template(kind: np.ndarray, alone: np.ndarray, values: np.ndarray, row: np.ndarray,
              bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    heads = np.ones(len(kind), bool)
    heads[1:] = (kind[1:] == LITERAL) | (kind[1:] != kind[:-1]) | (row[1:] != row[:-1]) | alone[1:] | alone[:-1]
    at = np.flatnonzero(heads)
    place = np.arange(len(kind)) - np.repeat(at, np.diff(at, append=len(kind)))
    slots = texts.mix(np.add.reduceat(values * (2 * place + 1).astype(np.uint64), at) | np.uint64(1))
    typed = kind[at]
    words = np.where(typed == LITERAL, values[at], texts.mix(typed.astype(np.uint64)))
    return words, np.where(typed == LITERAL, np.uint64(0), slots), np.searchsorted(at, bounds)


def item_windows(seen: list) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(view, size, hashes, places)`` of the windows that stand for benchmark items.

    These are all windows of WINDOW template words with LITERALS literal words.  An item without any has one window over
    its whole template, if that has as many literal words, and one over its words as they are.
    """
    short = np.zeros(len(seen[WORDS][2]) - 1, bool)
    for view, (words, slots, bounds) in enumerate(seen):
        count = np.diff(bounds)
        if view == WORDS:
            whole = short
        else:
            window, place = texts.runs(words, bounds, WINDOW)
            keep = (slots[place[:, None] + np.arange(WINDOW)] == 0).sum(1) >= LITERALS
            yield view, WINDOW, window[keep], place[keep]
            without = np.bincount(texts.rows_of(bounds)[place[keep]], minlength=len(count)) == 0
            short |= without
            whole = without & (np.bincount(texts.rows_of(bounds)[slots == 0], minlength=len(count)) >= LITERALS)
        for size in np.unique(count[whole & (count > 0)]):
            window, place = texts.runs(words, bounds, size)
            keep = np.isin(place, bounds[:-1][whole & (count == size)])
            yield view, size, window[keep], place[keep]


def document_windows(sizes: list[tuple[int, int]], sketch: np.ndarray):
    """The windows of documents whose hash is in ``sketch``, for each ``(view, size)`` that items have."""
    def pick(seen: list) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        for view, size in sizes:
            window, place = texts.runs(*seen[view][::2], size)
            bit = window & np.uint64(SKETCH_BITS - 1)
            keep = (sketch[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            yield view, size, window[keep], place[keep]

    return pick


def windows_by(pick: Callable[[list], Iterator[tuple[int, int, np.ndarray, np.ndarray]]]):
    """A column function: the windows of each text that ``pick`` takes from its views."""
    @F.arrow_udf(WINDOWS)
    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            rows, parts = [np.empty(0, np.int64)], [pa.array([], ARROW_WINDOW)]
            for first, _, data, offsets in texts.chunks(column):
                seen = views(data, offsets)
                for view, size, window, place in pick(seen):
                    _, slots, bounds = seen[view]
                    row = np.searchsorted(bounds, place, "right") - 1
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(place) + 1) * size, pa.int32()),
                                                     pa.array(slots[place[:, None] + np.arange(size)].view(np.int64).ravel()))
                    rows.append(first + row)
                    parts.append(pa.StructArray.from_arrays([pa.array(window.view(np.int64)), pa.array(np.full(len(place), view), pa.int32()),
                                                             pa.array(place - bounds[row], pa.int32()), lists], fields=list(ARROW_WINDOW)))
            rows = np.concatenate(rows)
            order = np.argsort(rows, kind="stable")
            ends = np.searchsorted(rows[order], np.arange(len(column) + 1))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(parts).take(pa.array(order)))

    return windows


@F.udf(returnType=StructType([StructField("places", ArrayType(IntegerType())), StructField("same", ArrayType(IntegerType()))]), useArrow=False)
def agreeing(windows: list) -> tuple[list[int], list[int]]:
    """Places of the windows whose values agree with the others, and of those among them whose values are the item's own.

    Each item value stands for the document value that it meets in most windows; windows with another one don't count.
    Different item values may meet in one document value.
    """
    votes = Counter((i, d) for _, pairs in windows for i, d in pairs)
    chosen = dict(sorted(votes, key=lambda pair: (votes[pair], pair[0] == pair[1], pair)))
    fit = [(place, pairs) for place, pairs in windows if all(chosen[i] == d for i, d in pairs)]
    return [place for place, _ in fit], [place for place, pairs in fit if all(i == d for i, d in pairs)]


def likely_pairs(found: DataFrame, items: DataFrame, share: float) -> DataFrame:
    """``(d, t, i, k, v)``: documents and items, in one view, that may have ``share`` of the item's windows in common.

    If an item needs m of its n windows, any n - m + 1 of them hold one that is found.  The windows that the fewest documents have are taken, so
    a phrase that many questions and documents share brings no pairs together.
    """
    held = found.select("doc_id", "text_key", "view", "window").distinct().groupBy("view", "window").agg(F.count("*").alias("held"))
    of_item = Window.partitionBy("item_id", "__item", "view")
    needed = F.ceil(F.count("*").over(of_item) * F.lit(share))
    rank = F.row_number().over(of_item.orderBy(F.coalesce("held", F.lit(0)), "window", "item_place"))
    rare = (items.join(held, ["view", "window"], "left").select("*", rank.alias("rank"), (F.count("*").over(of_item) - needed + 1).alias("enough"))
            .where("rank <= enough AND held > 0"))
    return (found.select(F.col("doc_id").alias("d"), F.col("text_key").alias("t"), "view", "window").distinct()
            .join(rare.select(F.col("item_id").alias("i"), F.col("__item").alias("k"), "view", "window"), ["view", "window"])
            .select("d", "t", "i", "k", F.col("view").alias("v")).distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """Pairs of documents and benchmark items they contain, parameters changed or not.

    Returns ``doc_id, text_key, item_id, share, reworded``: ``share`` of the item's windows is found, at
    least ``share``, in the view that finds most; ``reworded`` tells whether any of them is found only with
    other numbers, names or units; ``text_key`` is xxhash64 of the document's text.  An item whose template has fewer than LITERALS literal words is found only
    word for word.  Null and empty texts on either side match nothing.  Repeated documents and items give one pair.
    """
    items = (benchmark.select("item_id", F.xxhash64("text").alias("__item"), F.explode(windows_by(item_windows)(F.col("text"))).alias("w"))
             .select("item_id", "__item", "w.view", "w.window", F.col("w.place").alias("item_place"), F.col("w.slots").alias("item_slots"))
             .distinct().checkpoint())
    all_items = items
    bits = items.select(F.pmod("window", F.lit(SKETCH_BITS)).cast("int").alias("bit")).distinct().toArrow()["bit"].to_numpy()  # at most SKETCH_BITS
    sketch = np.zeros(SKETCH_BITS, np.uint8)
    sketch[bits] = 1
    sizes = [tuple(r) for r in items.select("view", F.size("item_slots")).distinct().collect()]
    windows = windows_by(document_windows(sizes, np.packbits(sketch, bitorder="little")))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), windows(F.col("text")).alias("w"))
    found = found.select("doc_id", "text_key", F.explode("w").alias("w")).select("doc_id", "text_key", "w.*").checkpoint()
    items = items.join(likely_pairs(found, items, share), [items["item_id"].eqNullSafe(F.col("i")), F.col("__item") == F.col("k"), F.col("view") == F.col("v")]).drop("i", "k", "v")
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("i"), F.col("slots").alias("d")), lambda p: p["i"] != 0)
    # One group per place where an item may begin in a document: its placeholders must agree with each other.
    same_text = found["doc_id"].eqNullSafe(F.col("d")) & (found["text_key"] == F.col("t"))
    begun = (found.join(items, same_text & (found["view"] == items["view"]) & (found["window"] == items["window"])).drop(items["view"], items["window"])
             .groupBy("doc_id", "text_key", "item_id", "__item", "view", (F.col("place") - F.col("item_place")).alias("begin"))
             .agg(agreeing(F.collect_set(F.struct(F.col("item_place").alias("place"), pairs.alias("pairs")))).alias("fit")))
    count = lambda places: F.size(F.array_distinct(F.flatten(F.collect_list(places))))
    leaks = (begun.groupBy("doc_id", "text_key", "item_id", "__item", "view")
             .agg(count("fit.places").alias("found"), count("fit.same").alias("same"))
             .select("*", (F.col("same") < F.col("found")).alias("reworded")))
    totals = all_items.groupBy("item_id", "__item", "view").agg(F.count_distinct("item_place").alias("windows"))
    same = leaks["item_id"].eqNullSafe(totals["item_id"]) & (leaks["__item"] == totals["__item"]) & (leaks["view"] == totals["view"])
    return (leaks.join(totals, same).where(F.col("found") >= F.col("windows") * F.lit(share))
            .groupBy("doc_id", "text_key", leaks["item_id"])
            .agg(F.min(F.struct((-F.col("found") / F.col("windows")).alias("share"), "reworded")).alias("best"))
            .select("doc_id", "text_key", "item_id", (-F.col("best.share")).alias("share"), "best.reworded"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, all columns as they are."""
    leaks = find_leaks(docs, benchmark, share).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__key")), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    leaks = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "share", "reworded")
