"""Removal of long strings that occur more than once, by suffix sorting.

Every string of LEAST bytes is assigned to one anchor, the smallest hash of its
inner strings of ANCHOR bytes; equal strings have equal anchors.  The windows
that share an anchor in a text form a segment.  Segments are counted over the
corpus: equal ones are repeats throughout, and one without a partner at its
anchor has none.  Only where different segments share an anchor are their texts
fetched and their suffixes sorted in two stages: those smaller than their successors
directly, the rest by scanning the buckets of first bytes.  Common prefixes of
neighbours then tell which strings repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from strata.llm import texts
from strata.llm.similarity import SKETCH_BITS, whole_groups
from strata.session import checkpoint_root
from strata.sources.tables import read_table

LEAST, ANCHOR = 400, 128
#: Bytes whose suffixes are sorted together, unless one anchor has more.
SORT_BYTES = 1 << 18
#: Bytes compared at once when suffixes are equal so far.
STEP = 50

_SEGMENTS = ArrayType(StructType([StructField("anchor", LongType()), StructField("segment", LongType()),
                                  StructField("at", IntegerType()), StructField("windows", IntegerType())]))
_RUNS = ArrayType(StructType([StructField("at", IntegerType()), StructField("windows", IntegerType())]))


def chunk_segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(anchors, segments, starts, windows)`` of a chunk of texts; ``starts`` count from the chunk's begin."""
    size = len(data) - LEAST + 1
    if size <= 0 or np.diff(offsets).max() < LEAST:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    hashes = {1: texts.mix(data.astype(np.uint64) + np.uint64(1))}
    for k in range(8):  # strings of twice the length
        half = hashes[1 << k]
        hashes[2 << k] = half[:-(1 << k)] * texts._POWERS[k] + half[1 << k:]
        if 1 << k not in (16, 128):
            del hashes[1 << k]
    least = texts.mix(hashes[128]) >> np.uint64(28) << np.uint64(28) | np.arange(len(hashes[128]), dtype=np.uint64)
    span, reach = LEAST - ANCHOR + 1, 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:size], least[span - reach:span - reach + size])
    # windows may not leave their text
    valid = np.zeros(size + 1, np.int8)
    ends = np.maximum(offsets[1:] - LEAST + 1, offsets[:-1])
    np.add.at(valid, np.minimum(offsets[:-1], size), 1)
    np.add.at(valid, np.minimum(ends, size), -1)
    valid = np.cumsum(valid[:-1], dtype=np.int8) > 0
    goes_on = valid[1:] & valid[:-1] & (least[1:] == least[:-1])
    first = np.flatnonzero(valid & ~np.concatenate(([False], goes_on)))
    last = np.flatnonzero(valid & ~np.concatenate((goes_on, [False])))
    place = (least[first] & np.uint64((1 << 28) - 1)).astype(np.int64)
    content = [hashes[256][i] * texts._POWERS[9] + hashes[128][i + 256] * texts._POWERS[10] + hashes[16][i + 384] for i in (first, last)]
    shape = ((place - first) << 20 | last - first).astype(np.uint64)
    return (texts.mix(hashes[128][place]), texts.mix(texts.mix(content[0]) * texts._POWERS[11] + content[1] + texts.mix(shape)),
            first, last - first + 1)


@F.arrow_udf(_SEGMENTS)
def text_segments(column: pa.Array) -> pa.Array:
    """The segments of each text, places in bytes."""
    parts, counts = [], [np.zeros(1, np.int64)]
    for _, _, data, offsets in texts.chunks(column, 1 << 18):
        anchors, segments, starts, windows = chunk_segments(data, offsets)
        row = np.searchsorted(offsets, starts, "right") - 1
        parts.append((anchors.view(np.int64), segments.view(np.int64), (starts - offsets[row]).astype(np.int32), windows.astype(np.int32)))
        counts.append(np.bincount(row, minlength=len(offsets) - 1))
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, t) for t in (np.int64, np.int64, np.int32, np.int32)]
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.StructArray.from_arrays(
        [pa.array(c) for c in columns], names=["anchor", "segment", "at", "windows"]))


def sort_directly(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the LEAST bytes that follow them; bytes beyond the end count as 0."""
    padded = np.concatenate((data, np.zeros(LEAST + STEP, np.uint8)))
    order, group = starts.copy(), np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    for depth in range(0, LEAST, STEP):
        if not len(tied):
            break
        key = np.empty((len(tied), STEP + 4), np.uint8)
        key[:, :4] = group[tied].astype(">u4").view(np.uint8).reshape(-1, 4)
        key[:, 4:] = np.lib.stride_tricks.sliding_window_view(padded, STEP)[order[tied] + depth]
        turn = np.argsort(key.view(f"S{STEP + 4}").ravel(), kind="stable")
        key, order[tied] = key[turn], order[tied][turn]  # tied places of a group follow each other
        new = np.concatenate(([True], (key[1:] != key[:-1]).any(1)))
        head = np.flatnonzero(new)
        length = np.diff(head, append=len(tied))
        group[tied] = tied[np.repeat(head, length)]
        tied = tied[np.repeat(length > 1, length)]
    return order


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All places of ``data`` in the order of their suffixes, exact for at least the first LEAST bytes."""
    size = len(data)
    step = np.flatnonzero(data[1:] != data[:-1])  # last places of runs of one byte
    smaller = np.concatenate((data[step] < data[step + 1], [False]))  # than its successor; the end is the smallest
    smaller = np.repeat(smaller, np.diff(np.concatenate(([-1], step, [size - 1]))))
    direct = sort_directly(data, np.flatnonzero(smaller))
    cuts = np.searchsorted(data[direct], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    buckets[data[-1]].append(np.array([size - 1]))
    out = []

    def induce(places: np.ndarray) -> None:
        """Put the larger predecessors of sorted suffixes at the ends of their buckets."""
        before = places[places > 0] - 1
        before = before[~smaller[before]]
        first = data[before]
        turn = np.argsort(first, kind="stable")
        before, first = before[turn], first[turn]
        heads = np.flatnonzero(np.diff(first.astype(np.int16), prepend=-1))
        for part, byte in zip(np.split(before, heads[1:]), first[heads], strict=False):
            buckets[byte].append(part)

    for byte in range(256):
        for places in buckets[byte]:  # grows while runs of this byte are induced
            induce(places)
            out.append(places)
        sorted_ones = direct[cuts[byte]:cuts[byte + 1]]
        induce(sorted_ones)
        out.append(sorted_ones)
    return np.concatenate(out)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each place with the one before it in ``order``, at most LEAST."""
    padded = np.lib.stride_tricks.sliding_window_view(np.concatenate((data, np.zeros(LEAST + STEP, np.uint8))), STEP)
    length, alive = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for depth in range(0, LEAST, STEP):
        same = padded[order[alive] + depth] == padded[order[alive - 1] + depth]
        whole = same.all(1)
        length[alive] += np.where(whole, STEP, same.argmin(1))
        alive = alive[whole]
    return length


def repeated_windows(contents: list[bytes], windows: np.ndarray) -> list[np.ndarray]:
    """For each segment which of its windows also start elsewhere in these segments."""
    data = np.frombuffer(b"".join(contents), np.uint8)
    begins = np.cumsum([0, *map(len, contents)])
    member = np.concatenate([np.arange(b, b + w) for b, w in zip(begins[:-1], windows, strict=True)])
    wanted = np.zeros(len(data), bool)
    wanted[member] = True
    order = suffix_array(data)
    order = order[wanted[order]]
    equal = np.append(common_prefixes(data, order) >= LEAST, False)
    repeated = np.zeros(len(data), bool)
    repeated[order] = equal[:-1] | equal[1:]
    return [repeated[b:b + w] for b, w in zip(begins[:-1], windows, strict=True)]


def sort_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows in the segments that occur once; whole anchors are sorted together."""
    for table, bounds in whole_groups(batches, ["anchor"]):
        content, windows = table["content"].to_pylist(), table["windows"].to_numpy()
        once, at = table["copies"].to_numpy() == 1, table["at"].to_numpy()
        size = np.concatenate(([0], np.cumsum([len(c) for c in content])))
        rows, begin, count, first = [], [], [], 0
        while first < len(bounds) - 1:
            last = max(first + 1, int(np.searchsorted(size[bounds], size[bounds[first]] + SORT_BYTES, "right")) - 1)
            a, b = bounds[first], bounds[last]
            for i, repeated in enumerate(repeated_windows(content[a:b], windows[a:b]), a):
                if once[i] and repeated.any():
                    edge = np.flatnonzero(np.diff(np.concatenate(([False], repeated, [False])).astype(np.int8)))
                    rows += [i] * (len(edge) // 2)
                    begin += (at[i] + edge[::2]).tolist()
                    count += (edge[1::2] - edge[::2]).tolist()
            first = last
        yield pa.RecordBatch.from_arrays([table["key"].combine_chunks().take(pa.array(rows, pa.int64())), pa.array(begin, pa.int32()), pa.array(count, pa.int32())],
                                         names=["key", "at", "windows"])


def possible(keys: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test that is true for all values of a column and, while they are few, false for most others.

    It is a sketch of fixed size, so it can be sent to all tasks whatever the number of keys.
    """
    bits = keys.select(F.pmod(F.xxhash64(column), F.lit(SKETCH_BITS)).cast("int").alias("b")).distinct().toArrow()["b"].to_numpy()
    marks = np.zeros(SKETCH_BITS, np.uint8)
    marks[bits] = 1
    packed = np.packbits(marks, bitorder="little")

    @F.arrow_udf(BooleanType())
    def marked(column: pa.Array) -> pa.Array:
        bit = column.to_numpy(zero_copy_only=False)
        return pa.array((packed[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool))

    return lambda c: marked(F.pmod(F.xxhash64(c), F.lit(SKETCH_BITS)))


@F.arrow_udf(ArrayType(BinaryType()))
def cut_out(column: pa.Array, runs: pa.Array) -> pa.Array:
    """The bytes under each run of windows."""
    column = column.cast(pa.binary())
    return pa.array([[t.as_py()[r["at"]:r["at"] + r["windows"] + LEAST - 1] for r in run.as_py()] for t, run in zip(column, runs, strict=True)],
                    pa.list_(pa.binary()))


@F.arrow_udf(StructType([StructField("kept", BinaryType()), StructField("removed", LongType()), StructField("spans", LongType())]))
def without_runs(column: pa.Array, runs: pa.Array) -> pa.Array:
    """What is left of each text without the bytes under its runs, the bytes removed and the number of gaps."""
    out = []
    for text, run in zip(column.cast(pa.binary()), runs, strict=True):
        text, run = text.as_py() or b"", run.as_py() or []
        kept, at, spans = [], 0, 0
        for begin, end in sorted((r["at"], r["at"] + r["windows"] + LEAST - 1) for r in run):
            if begin > at or not spans:
                kept.append(text[at:begin])
                spans += 1
            at = max(at, end)
        kept = b"".join([*kept, text[at:]])
        out.append({"kept": kept, "removed": len(text) - len(kept), "spans": spans})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", pa.int64()), ("spans", pa.int64())]))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by a struct of ``kept`` (bytes), ``removed`` and ``spans``.

    Removed is every byte covered by a string of LEAST bytes that also starts anywhere else, in the same text or another;
    matches never cross texts.  Null counts as empty; shorter texts stay whole; repeated rows are each other's
    repeats.  ``kept`` can end within a character.  Other columns and all rows stay.
    """
    checkpoint_root(docs.sparkSession)
    key = F.unhex(F.md5(F.col(text)))
    # The text is dropped before its segments become rows.
    rows = docs.select(F.col("doc_id").alias("id"), key.alias("key"), text_segments(text).alias("s"))
    rows = rows.select("id", "key", F.explode("s").alias("s")).select("id", "key", "s.*").checkpoint()
    counted = rows.groupBy("anchor", "segment").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "id", "at", "windows")).alias("one"))
    counted = counted.select("anchor", "segment", "copies", "one.*").checkpoint()
    everywhere = rows.join(counted.where("copies > 1").select("anchor", "segment"), ["anchor", "segment"], "left_semi").select("key", "at", "windows")
    mixed = counted.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("least")).where("kinds > 1 AND least = 1")
    wanted = (counted.join(mixed.select("anchor"), "anchor").groupBy("key", "id")
              .agg(F.collect_list(F.struct("at", "windows", "anchor", "copies")).alias("runs")).checkpoint())
    source = docs.where(possible(wanted, "key")(key)).select(F.col("doc_id").alias("__id"), key.alias("__key"), F.col(text).alias("__text"))
    runs = F.transform("runs", lambda r: F.struct(r["at"].alias("at"), r["windows"].alias("windows")))
    contents = (wanted.join(source, (F.col("key") == F.col("__key")) & F.col("id").eqNullSafe(F.col("__id")))
                .select("key", F.arrays_zip("runs", cut_out("__text", runs).alias("content")).alias("r")).select("key", F.explode("r").alias("r"))
                .select("key", "r.runs.*", "r.content").dropDuplicates(["key", "at"]))
    partly = contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort_segments, "key binary, at int, windows int")
    found = everywhere.union(partly).groupBy("key").agg(F.collect_set(F.struct("at", "windows")).alias("__runs")).checkpoint()
    columns = [F.col(f"`{c}`") for c in docs.columns if c != text]
    marked = docs.withColumn("__hit", F.coalesce(possible(found, "key")(key), F.lit(False)))
    none = F.struct(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("kept"), F.lit(0).cast("long").alias("removed"), F.lit(0).cast("long").alias("spans"))
    hit = marked.where("__hit").join(found, key == F.col("key"), "left").select(*columns, without_runs(F.col(text), F.col("__runs")).alias(text))
    return marked.where("NOT __hit").select(*columns, none.alias(text)).unionByName(hit)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without long repeated strings, as a digest."""
    left = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", (F.length("text.kept") + F.col("text.removed")).cast("long").alias("n_bytes"), F.col("text.removed").alias("n_removed"),
                       F.col("text.spans").alias("n_spans"), F.sha2("text.kept", 256).alias("kept_sha256"))
