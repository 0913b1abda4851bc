"""N-gram Jaccard join with Bayesian pruning of candidates.

Texts are sets of five-word shingles.  MinHash bands propose candidate pairs;
their MinHash values are compared a few at a time, and a pair is dropped as
soon as the posterior probability that it reaches the threshold falls below a
tolerance.  What survives is verified exactly on the shingle sets.

Equal texts are one node with a weight.  Tasks return sums and spanning trees,
never pairs, so a group of many near copies costs comparisons but no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from strata.llm import texts
from strata.operators.graphs import connected_components
from strata.session import checkpoint_root
from strata.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, BAND_VALUES = 20, 4
VALUES = BANDS * BAND_VALUES
#: A task compares the rows of two blocks of a group; blocks hold at most so many rows and shingles.
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 4_000_000
SKETCH_BITS = 1 << 23

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, VALUES, np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, VALUES, np.uint32)


@F.arrow_udf(BinaryType())
def minhash_values(column: pa.Array) -> pa.Array:
    """VALUES MinHash values of 4 bytes each; null for a text without words."""
    out: list[bytes | None] = []
    for first, last, data, offsets in texts.chunks(column):
        starts, ends, bounds = texts.word_spans(data, offsets)
        values, _, bounds = texts.shingles(texts.word_hashes(data, starts, ends), bounds, SHINGLE_WORDS)
        some = np.flatnonzero(np.diff(bounds))
        least = np.empty((len(some), VALUES), np.uint32)
        values = (values >> np.uint64(32)).astype(np.uint32)
        for k in range(VALUES if len(some) else 0):
            least[:, k] = np.minimum.reduceat(values * _FACTORS[k] + _SHIFTS[k], bounds[some])
        found: list[bytes | None] = [None] * (last - first)
        for i, row in zip(some, least, strict=True):
            found[i] = row.tobytes()
        out += found
    return pa.array(out, pa.binary())


def shingle_sets(sketch: np.ndarray):
    """A function of text and a key: the sorted distinct shingles, null where the key isn't in ``sketch``."""
    @F.arrow_udf(ArrayType(LongType()))
    def sets(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, keys in batches:
            bit = keys.to_numpy(zero_copy_only=False).astype(np.int64) & SKETCH_BITS - 1
            wanted = (sketch[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
            out: list[np.ndarray | None] = []
            for _, _, data, offsets in texts.chunks(column.filter(pa.array(wanted))):
                starts, ends, bounds = texts.word_spans(data, offsets)
                values, _, bounds = texts.shingles(texts.word_hashes(data, starts, ends), bounds, SHINGLE_WORDS)
                out += [np.unique(x) for x in np.split(values.view(np.int64), bounds[1:-1])]
            found = iter(out)
            yield pa.array([next(found) if w else None for w in wanted], pa.list_(pa.int64()))

    return sets


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For n compared values: fewest equal ones at which the posterior of reaching ``threshold`` is still ``tolerance``.

    With a uniform prior, that posterior is the chance of at most m successes in n + 1 trials at ``threshold``.
    """
    out = []
    for n in range(VALUES + 1):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches into tables of whole groups, each with the groups' bounds."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        bounds = _group_bounds(table, keys)
        if len(bounds) > 2:
            yield table.slice(0, bounds[-2]), bounds[:-1]
            table = table.slice(bounds[-2])
        rest = table
    if rest is not None and rest.num_rows:
        yield rest, _group_bounds(rest, keys)


def _group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(max(table.num_rows - 1, 0), bool)
    for key in keys:
        values = table[key].to_numpy()
        new |= values[1:] != values[:-1]
    return np.concatenate(([0], np.flatnonzero(new) + 1, [table.num_rows]))


class Forest:
    """Union of numbered items; keeps each item's root, the smallest of its set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join pairs of items, all at once."""
        while True:
            a, b = self.root[left], self.root[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root != (up := self.root[self.root])).any():
                self.root = up


def in_blocks(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deal the rows of each group to pairs of its blocks: ``(block, with_block)``; a group of one block stays whole.

    ``blocks`` is the number of blocks of the row's group.
    """
    rows = members.withColumn("__blocks", blocks).withColumn("__own", F.pmod(F.xxhash64("node"), F.col("__blocks")).cast("int"))
    rows = rows.withColumn("__other", F.explode(F.sequence(F.lit(0), (F.col("__blocks") - 1).cast("int"))))
    return (rows.withColumn("block", F.least("__own", "__other")).withColumn("with_block", F.greatest("__own", "__other"))
            .withColumn("first", F.col("__own") == F.col("block")).drop("__blocks", "__own", "__other")
            .repartition(group, "block", "with_block").sortWithinPartitions(group, "block", "with_block", "node"))


def candidate_links(nodes: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links ``(src, dst)`` that join all nodes connected by candidates which the Bayesian pruning keeps."""
    least = least_matches(threshold, tolerance)
    width = 4 * BAND_VALUES
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("values", k * width + 1, width)) for k in range(BANDS)])
    rows = nodes.select("node", F.explode(bands).alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    members = rows.join(shared, "bucket").join(nodes.select("node", "values"), "node")

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["bucket", "block", "with_block"]):
            node, group = table["node"].to_numpy(), texts.rows_of(bounds)
            values = np.frombuffer(b"".join(table["values"].to_pylist()), np.uint32).reshape(-1, VALUES)
            forest, size = Forest(len(node)), int(np.diff(bounds).max())
            for step in range(1, size):
                left = np.flatnonzero(group[step:] == group[:-step])
                left = left[forest.root[left] != forest.root[left + step]]  # joined already: verified together later
                same = np.zeros(len(left), np.int64)
                for n in range(0, VALUES, 8):
                    same += (values[left, n:n + 8] == values[left + step, n:n + 8]).sum(1)
                    likely = same >= least[n + 8]
                    left, same = left[likely], same[likely]
                forest.join(left, left + step)
            tied = np.flatnonzero(forest.root != np.arange(len(node)))
            yield pa.record_batch({"src": node[tied], "dst": node[forest.root[tied]]})

    return in_blocks(members, "bucket", F.ceil(F.col("rows") / BLOCK_ROWS / 4)).mapInArrow(prune, "src long, dst long")


def verified_links(members: DataFrame, threshold: float) -> DataFrame:
    """Exact check of all pairs within each group: ``(node, links, peer)`` per block, links weighted by copies."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["group", "block", "with_block"]):
            table = table.combine_chunks()
            node, copies, first = (table[c].to_numpy() for c in ("node", "copies", "first"))
            across = table["block"].to_numpy() != table["with_block"].to_numpy()
            sets = table["shingles"].chunk(0)
            offsets, flat = sets.offsets.to_numpy(), sets.values.to_numpy()
            links, peer = np.zeros(len(node), np.int64), node.copy()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                sizes = np.diff(offsets[a:b + 1])
                close = jaccard_matrix(flat[offsets[a]:offsets[b]], sizes) >= threshold
                if across[a]:
                    close &= first[a:b, None] != first[None, a:b]
                np.fill_diagonal(close, False)
                links[a:b] = close @ copies[a:b]
                forest = Forest(b - a)
                forest.join(*np.nonzero(np.triu(close)))
                peer[a:b] = node[a:b][forest.root]
            yield pa.record_batch({"node": node, "links": links, "peer": peer})

    blocks = F.greatest(F.ceil(F.col("rows") / BLOCK_ROWS), F.ceil(F.col("size") / BLOCK_SHINGLES))
    return in_blocks(members, "group", blocks).mapInArrow(verify, "node long, links long, peer long")


def jaccard_matrix(values: np.ndarray, sizes: np.ndarray, columns: int = 4096) -> np.ndarray:
    """Jaccard similarity of all pairs of sets, given one after the other as distinct values."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1  # a value of one set alone adds to no intersection
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for start in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, (start, start + columns))
        held = np.zeros((len(sizes), min(columns, int(shared.sum()) - start)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        common += held @ held.T
    common = common.astype(np.float64)
    return common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1)


def join_similar(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6, text: str = "text") -> DataFrame:
    """One row per document: ``(doc_id, text_key, class_id, n_links)``.

    Documents are linked when the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``n_links`` is the number of other documents linked directly, equal copies included; ``class_id`` is the
    smallest ``doc_id`` reachable by links.  Words are compared without regard to the case of A-Z; a text of fewer
    than five words is one shingle.  Null texts and texts without words link with nothing.  Repeated rows
    count as copies.  ``text_key`` is the MD5 of the text.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", F.col(text).alias("text"))
    rows = docs.select("doc_id", F.md5("text").alias("text_key"), minhash_values("text").alias("values")).checkpoint()
    nodes = (rows.where("values IS NOT NULL").groupBy("text_key")
             .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("values").alias("values"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    groups = (connected_components(candidate_links(nodes, threshold, tolerance))
              .select(F.col("vertex").alias("node"), F.col("component").alias("group")))
    members = nodes.drop("values").join(groups, "node").withColumn("bit", F.xxhash64("text_key")).checkpoint()
    # The sketch of fixed size spares most texts without partners the second look; the join below is exact.
    sketch = np.zeros(SKETCH_BITS, np.uint8)
    sketch[members.select(F.pmod("bit", F.lit(SKETCH_BITS)).cast("int").alias("b")).distinct().toArrow()["b"].to_numpy()] = 1
    keyed = docs.select(F.col("doc_id").alias("id"), F.md5("text").alias("key"), "text")
    sets = (keyed.select("id", "key", shingle_sets(np.packbits(sketch, bitorder="little"))(F.col("text"), F.xxhash64("key")).alias("shingles"))
            .where("shingles IS NOT NULL"))
    sets = (members.join(sets, (F.col("text_key") == F.col("key")) & F.col("first_id").eqNullSafe(F.col("id")))
            .select("node", "group", "copies", "shingles").dropDuplicates(["node"]).checkpoint())
    sizes = sets.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("shingles")).alias("size"))
    checked = verified_links(sets.join(sizes, "group"), threshold).checkpoint()
    classes = connected_components(checked.select(F.col("node").alias("src"), F.col("peer").alias("dst")))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    found = (nodes.drop("values").join(links, "node", "left").join(classes, F.col("node") == F.col("vertex"), "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = found.groupBy("component").agg(F.min("first_id").alias("class_id"))
    found = found.join(least, "component").select(
        "text_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("doc_id", "text_key", F.col("values").isNotNull().alias("__some")).join(found, "text_key", "left")
    return out.select("doc_id", "text_key", F.when(F.col("__some"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
                      F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without near copies: of each class the row with the smallest ``doc_id`` stays, once, as it is."""
    joined = join_similar(docs, threshold).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    rows = (joined.groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
            .agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).checkpoint())
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & (F.md5(docs["text"]) == F.col("__key"))
    kept = docs.join(rows.where("NOT kept OR rows > 1 AND __key IS NOT NULL").select("__id", "__key"), same, "left_anti")
    repeated = rows.where("kept AND rows > 1 AND __key IS NOT NULL").select("__id", "__key")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return join_similar(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))
