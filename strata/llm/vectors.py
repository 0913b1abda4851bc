"""Near copies of embeddings by dual traversal of cover trees.

Vectors are dealt to blocks by their nearest pivot.  Each block gets a cover tree:
nested levels of nodes with halving radii.  For every two blocks whose balls
are close enough, both trees are walked at once, and a pair of nodes is dropped
as soon as their covering radii show that no pair below can reach the
threshold.  All pairs that do are found, and none below it.  A task takes a tile
of such pairs, so a block is sent to a number of tasks that doesn't grow with
the number of blocks until tiles have their full size.

Equal vectors are one node with a weight.  Tasks return sums and spanning
trees, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType

from strata.llm.similarity import Forest, whole_groups
from strata.operators.graphs import connected_components
from strata.session import checkpoint_root
from strata.sources.tables import read_table

BLOCK_ROWS, MAX_PIVOTS = 4096, 1024
#: Tiles on a side that blocks are dealt to, and the most blocks on a side of a tile.
TILES, TILE_BLOCKS = 16, 16
#: Radii of the tree's levels for unit vectors, from the top.
RADII = (1.0, 0.5, 0.25)
#: Node pairs whose distances are worked out at once.
PAIRS_AT_ONCE = 1 << 16

TREE = "block long, place int, node long, copies long, unit binary, top int, middle int, low int, reach double"


def units_of(table: pa.Table, column: str = "unit") -> np.ndarray:
    values = table[column].to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def cover(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the index of its node: a net of points more than ``radius`` apart that covers all."""
    near = (points @ points.T).astype(np.float32) >= np.float32(1 - radius ** 2 / 2)
    node, free = np.full(len(points), -1), np.ones(len(points), bool)
    for i in range(len(points)):
        if free[i]:
            mine = near[i] & free
            mine[i] = True
            node[mine] = i
            free &= ~mine
    return node


def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Order each block by its cover tree: every row names its node on each level by that node's place."""
    for table, bounds in whole_groups(batches, ["block"]):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            part = table.slice(a, b - a)
            points = units_of(part)
            levels, of = [], np.arange(len(points))
            for radius in reversed(RADII):  # nodes of a level are nodes of all levels below
                net = np.unique(of)
                of = net[cover(points[net], radius)][np.searchsorted(net, of)]
                levels.append(of)
            low, middle, top = levels
            own = np.arange(len(points))
            order = np.lexsort((own, own != low, low, low != middle, middle, middle != top, top))
            place = np.empty_like(own)
            place[order] = own
            reach = np.full(len(points), np.nan)
            reach[0] = np.linalg.norm(points - points[order[0]], axis=1).max()  # of the ball round the first row
            yield pa.RecordBatch.from_arrays([
                part["block"].combine_chunks().take(pa.array(order)), pa.array(own, pa.int32()), *[part[c].combine_chunks().take(pa.array(order)) for c in ("node", "copies", "unit")],
                *[pa.array(place[level[order]], pa.int32()) for level in (top, middle, low)], pa.array(reach, mask=np.isnan(reach))],
                names=[f.split()[0] for f in TREE.split(", ")])


class Tree:
    """The levels of a block's tree: places of the nodes, their covering radii, and where their children begin."""

    def __init__(self, points: np.ndarray, parents: list[np.ndarray]):
        self.points, self.levels = points, []
        for parent in [*parents, np.arange(len(points))]:
            nodes, first = np.unique(parent, return_index=True)  # the rows of a node follow each other
            far, below = np.zeros(len(points)), np.flatnonzero(parent != np.arange(len(points)))
            far[below] = np.linalg.norm(points[below] - points[parent[below]], axis=1)
            self.levels.append((nodes, np.maximum.reduceat(far, first), first))

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first child on the next level, and the number of children."""
        first, below = self.levels[level][2], self.levels[level + 1][2]
        begin = np.searchsorted(below, first)
        return begin[nodes], np.diff(begin, append=len(below))[nodes]


def near_nodes(a: np.ndarray, ra: np.ndarray, b: np.ndarray, rb: np.ndarray, limit: float, strip: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of nodes that may have points within ``limit``, a few rows of the distance matrix at a time.

    For unit vectors, distance <= r + s means dot + r * s + (r * r / 2 - 1) + s * s / 2 >= 0: one matrix product.
    """
    ra = ra + limit + 1e-3
    a = np.column_stack([a, ra, ra * ra / 2 - 1, np.ones(len(a))]).astype(np.float32)
    b = np.column_stack([b, rb, np.ones(len(b)), rb * rb / 2]).astype(np.float32).T.copy()
    found = [np.flatnonzero(a[start:start + strip] @ b >= 0) + start * b.shape[1] for start in range(0, len(a), strip)]
    return np.divmod(np.concatenate(found), b.shape[1])


def close_pairs(left: Tree, right: Tree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of points with at least that cosine, by walking both trees down.

    The walk begins below levels that hardly group anything: their few wide nodes would be near to all others.
    """
    limit, last = np.sqrt(2 - 2 * cosine), len(RADII)
    pairs = [len(a) * len(b) for (a, _, _), (b, _, _) in zip(left.levels, right.levels, strict=True)]
    top = next((level for level in range(last) if 4 * pairs[level] <= pairs[last]), last)
    (a, ra, _), (b, rb, _) = left.levels[top], right.levels[top]
    todo = [(top, *near_nodes(left.points[a], ra, right.points[b], rb, limit))]
    while todo:
        level, p, q = todo.pop()
        if level == last:
            p, q = left.levels[level][0][p], right.levels[level][0][q]
            near = np.einsum("ij,ij->i", left.points[p], right.points[q]) >= cosine
            yield p[near], q[near]
            continue
        (p0, pn), (q0, qn) = left.children(level, p), right.children(level, q)
        ends = np.cumsum(pn * qn)
        cuts = np.searchsorted(ends, np.arange(PAIRS_AT_ONCE, ends[-1] if len(ends) else 0, PAIRS_AT_ONCE)) + 1
        for part in np.split(np.arange(len(p)), np.unique(cuts)):
            count = pn[part] * qn[part]
            of = np.repeat(part, count)
            k = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            for start in range(0, len(of), PAIRS_AT_ONCE):
                o, j = of[start:start + PAIRS_AT_ONCE], k[start:start + PAIRS_AT_ONCE]
                u, v = p0[o] + j // qn[o], q0[o] + j % qn[o]
                if level + 1 < last:
                    (a, ra, _), (b, rb, _) = left.levels[level + 1], right.levels[level + 1]
                    dot = np.einsum("ij,ij->i", left.points[a[u]], right.points[b[v]])
                    near = np.sqrt(np.maximum(2 - 2 * dot, 0)) <= ra[u] + rb[v] + limit + 1e-9
                    u, v = u[near], v[near]
                todo.append((level + 1, u, v))


def link_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per vector: ``(vec_id, n_links, component_id)``.

    Vectors of equal length are linked when their cosine, in double precision, is at least ``cosine``.  ``n_links`` counts other
    rows linked directly; ``component_id`` is the smallest ``vec_id`` reachable.  Vectors that are null, empty, all zero or
    hold null or non-finite components link with nothing.  Repeated rows count as copies.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    sound = (F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    nodes = (vectors.where(F.coalesce(sound, F.lit(False))).groupBy("v").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    sizes = nodes.groupBy(F.size("v").alias("n")).count().collect()  # one row per vector length
    pivots = {r["n"]: np.array([x["v"] for x in nodes.where(F.size("v") == r["n"]).orderBy(F.xxhash64("v")).limit(
        min(MAX_PIVOTS, -(-r["count"] // BLOCK_ROWS))).select("v").collect()]) for r in sizes}
    pivots = {n: p / np.linalg.norm(p, axis=1, keepdims=True) for n, p in pivots.items()}

    @F.arrow_udf(IntegerType())
    def nearest(column: pa.Array) -> pa.Array:
        return pa.array([int((pivots[len(x.values)] @ x.values.to_numpy()).argmax()) for x in column], pa.int32())

    @F.arrow_udf(BinaryType())
    def unit(column: pa.Array) -> pa.Array:
        scaled = [x.values.to_numpy() / np.abs(x.values.to_numpy()).max() for x in column]
        return pa.array([(x / np.linalg.norm(x)).tobytes() for x in scaled], pa.binary())

    rows = nodes.select("node", "copies", unit("v").alias("unit"), F.size("v").alias("n"), nearest("v").alias("cell"))
    cells = rows.groupBy("n", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    cells = cells.withColumn("before", F.sum("parts").over(Window.orderBy("n", "cell")) - F.col("parts"))  # at most MAX_PIVOTS rows a length
    trees = (rows.join(F.broadcast(cells), ["n", "cell"])
             .withColumn("block", F.col("before") + F.pmod(F.xxhash64("node"), F.col("parts")))
             .select("block", "node", "copies", "unit").repartition("block").sortWithinPartitions("block", "node")
             .mapInArrow(plant, TREE).checkpoint())
    balls = trees.where("reach IS NOT NULL").select("block", "unit", "reach")
    last = balls.agg(F.max("block")).first()[0]
    limit = float(np.sqrt(2 - 2 * cosine))

    @F.arrow_udf(DoubleType())
    def gap(a: pa.Array, b: pa.Array) -> pa.Array:
        ends = [(np.frombuffer(x.as_py()), np.frombuffer(y.as_py())) for x, y in zip(a, b, strict=True)]
        return pa.array([float(np.linalg.norm(x - y)) if len(x) == len(y) else np.inf for x, y in ends], pa.float64())

    others = balls.select("block", "unit", "reach", F.explode(F.sequence("block", F.lit(last or 0))).alias("other"))
    ends = balls.select(F.col("block").alias("other"), F.col("unit").alias("unit_b"), F.col("reach").alias("reach_b"))
    pairs = (others.join(ends, "other").where(gap("unit", "unit_b") <= F.col("reach") + F.col("reach_b") + F.lit(limit + 1e-9))
             .select(F.col("block").alias("a"), F.col("other").alias("b")).checkpoint())
    side = min(TILE_BLOCKS, max(1, ((last or 0) + 1) // TILES))
    tiles = pairs.select(F.floor(F.col("a") / side).alias("a"), F.floor(F.col("b") / side).alias("b")).distinct()
    sides = tiles.select("a", "b", F.col("a").alias("tile")).union(tiles.where("a < b").select("a", "b", F.col("b").alias("tile")))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["a", "b"]):
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                part = table.slice(start, end - start)
                node, copies, block = (part[c].to_numpy() for c in ("node", "copies", "block"))
                tile, first = (part["a"][0].as_py(), part["b"][0].as_py()), np.flatnonzero(np.diff(block, prepend=-1))
                planted = []
                for begin, size in zip(first, np.diff(first, append=len(block)), strict=True):
                    rows = part.slice(begin, size)
                    planted.append((begin, block[begin] // side, rows["reach"][0].as_py(), Tree(units_of(rows), [rows[c].to_numpy() for c in ("top", "middle", "low")])))
                forest, links = Forest(len(node)), np.zeros(len(node), np.int64)
                for (i, of_left, reach, left), (j, of_right, reach_b, right) in combinations_with_replacement(planted, 2):
                    if (of_left, of_right) != tile or left.points.shape[1] != right.points.shape[1]:
                        continue
                    if np.linalg.norm(left.points[0] - right.points[0]) > reach + reach_b + limit + 1e-9:
                        continue
                    for p, q in close_pairs(left, right, cosine):
                        if i == j:
                            p, q = p[p < q], q[p < q]
                        if len(p):
                            p, q = p + i, q + j
                            links += np.bincount(p, copies[q], len(node)).astype(np.int64) + np.bincount(q, copies[p], len(node)).astype(np.int64)
                            forest.join(p, q)
                some = np.flatnonzero(links)
                yield pa.record_batch({"node": node[some], "links": links[some], "peer": node[forest.root[some]]})

    found = (trees.withColumn("tile", F.floor(F.col("block") / side)).join(sides, "tile").repartition("a", "b").sortWithinPartitions("a", "b", "block", "place")
             .mapInArrow(walk, "node long, links long, peer long").checkpoint())
    classes = connected_components(found.select(F.col("node").alias("src"), F.col("peer").alias("dst")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = (nodes.join(links, "node", "left").join(classes, F.col("node") == F.col("vertex"), "left")
              .withColumn("component", F.coalesce("component", "node")))
    least = joined.groupBy("component").agg(F.min("first_id").alias("least_id"))
    joined = joined.join(least, "component").select("v", "least_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return vectors.join(joined, "v", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("least_id", "vec_id").alias("component_id"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding; of each component the smallest id is kept."""
    return link_vectors(read_table(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
