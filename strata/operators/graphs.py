"""Graph algorithms as iterated DataFrame joins and aggregates.

A graph is an edge table ``(src, dst[, weight])``.  Every algorithm is a loop
of joins and grouped aggregates whose state is one row per vertex (or per
reachable pair); messages to a hot vertex (an account followed from
everywhere) are summed or minimised with map-side partial aggregation, so no
task ever holds a whole neighbourhood.  Loop state is checkpointed to the
session's reliable checkpoint folder every few rounds to cut the lineage, and
loops that must converge run until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def vertices_of(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("vertex"))
            .union(edges.select(F.col("dst").alias("vertex"))).distinct())


def page_rank(edges: DataFrame, iterations: int = 10, reset: float = 0.15, damping: float = 0.85,
              checkpoint_every: int = 2) -> DataFrame:
    """PageRank over the distinct links: start at 1, then rank = reset + damping * inflow.

    Vertices without incoming links keep ``reset``; outdegree counts distinct links.
    """
    links = edges.select("src", "dst").distinct()
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("__deg"))
    links = _checkpoint(links.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("__deg")).alias("__share")))
    vertices = _checkpoint(vertices_of(links))
    ranks = vertices.select("vertex", F.lit(1.0).alias("rank"))
    for i in range(iterations):
        inflow = (links.join(ranks, links["src"] == ranks["vertex"])
                  .groupBy(F.col("dst").alias("vertex"))
                  .agg(F.sum(F.col("rank") * F.col("__share")).alias("__in")))
        ranks = (vertices.join(inflow, "vertex", "left")
                 .select("vertex", (F.lit(reset) + F.lit(damping) * F.coalesce("__in", F.lit(0.0))).alias("rank")))
        if (i + 1) % checkpoint_every == 0 or i + 1 == iterations:
            ranks = _checkpoint(ranks)
    return ranks


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each vertex to its smallest neighbour instead.

    A large star moves the neighbours above the vertex, a small star those below it and
    the vertex itself.  ``links`` are ``(a, b)`` with ``a > b``, and so is the result.
    """
    if large:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("v"), F.least("a", "m").alias("m"))
    moved = links.join(least, links["a"] == least["v"])
    if large:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select(F.col("v"), "m"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its undirected component.

    Alternates large and small stars until every component is one star round
    its smallest vertex.  The links never grow in number, and long chains
    shrink geometrically, so the rounds follow the logarithm of the size.
    """
    links = _checkpoint(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    before = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before, links = mark, _checkpoint(_star(_star(links, True), False))
    vertices = vertices_of(edges).where(F.col("vertex").isNotNull())
    return vertices.join(links, vertices["vertex"] == links["a"], "left").select(
        "vertex", F.coalesce("b", "vertex").alias("component"))


def shortest_paths(edges: DataFrame, source) -> DataFrame:
    """Least total weight of a directed path from ``source`` to every vertex (NULL when unreachable).

    Frontier relaxation: only vertices whose distance improved send new
    candidates in the next round.  Repeated edges use their smallest weight.
    """
    e = _checkpoint(edges.groupBy("src", "dst").agg(F.min("weight").alias("w")))
    dist = vertices_of(e).select("vertex", F.when(F.col("vertex") == F.lit(source), F.lit(0.0))
                                 .cast("double").alias("distance"))
    dist = _checkpoint(dist)
    frontier = dist.where(F.col("distance").isNotNull())
    while True:
        cand = (frontier.join(e, frontier["vertex"] == e["src"])
                .groupBy(F.col("dst").alias("vertex")).agg(F.min(F.col("distance") + F.col("w")).alias("__d")))
        improved = (cand.join(dist, "vertex")
                    .where(F.col("distance").isNull() | (F.col("__d") < F.col("distance")))
                    .select("vertex", F.col("__d").alias("distance")))
        improved = _checkpoint(improved)
        if improved.limit(1).count() == 0:
            return dist
        dist = _checkpoint(dist.join(improved.withColumnRenamed("distance", "__new"), "vertex", "left")
                           .select("vertex", F.coalesce("__new", "distance").alias("distance")))
        frontier = improved


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph.

    Edges are oriented from the lower to the higher (degree, id) end, so each
    triangle x < y < z is found exactly once as the path x -> y -> z closed by
    x -> z, and a high-degree vertex has few outgoing oriented edges: the
    number of paths examined stays within O(E^1.5).
    """
    und = (edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
           .where(F.col("a") != F.col("b")).distinct())
    und = _checkpoint(und)
    deg = (und.select(F.col("a").alias("v")).union(und.select(F.col("b").alias("v")))
           .groupBy("v").agg(F.count(F.lit(1)).alias("d")))
    da, db = deg.select(F.col("v").alias("a"), F.col("d").alias("da")), deg.select(F.col("v").alias("b"), F.col("d").alias("db"))
    j = und.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = _checkpoint(j.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                                    F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("w")))
    e1 = oriented.select(F.col("u").alias("x"), F.col("w").alias("y"))
    e2 = oriented.select(F.col("u").alias("y"), F.col("w").alias("z"))
    e3 = oriented.select(F.col("u").alias("x"), F.col("w").alias("z"))
    paths = e1.join(e2, "y")
    tri = paths.join(e3, ["x", "z"], "left_semi")
    per_vertex = (tri.select(F.explode(F.array("x", "y", "z")).alias("vertex"))
                  .groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles")))
    verts = und.select(F.col("a").alias("vertex")).union(und.select(F.col("b").alias("vertex"))).distinct()
    return verts.join(per_vertex, "vertex", "left").select(
        "vertex", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def _spread(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The greatest label that reaches each vertex along ``(src, dst)`` links; ``labels`` are ``(vertex, label)``."""
    frontier = labels = _checkpoint(labels)
    while True:
        offered = frontier.join(links, frontier["vertex"] == links["src"]).groupBy(F.col("dst").alias("vertex")).agg(F.max("label").alias("__new"))
        frontier = _checkpoint(offered.join(labels, "vertex", "left").where("label IS NULL OR __new > label").select("vertex", F.col("__new").alias("label")))
        if frontier.isEmpty():
            return labels
        labels = _checkpoint(labels.join(frontier.withColumnRenamed("label", "__new"), "vertex", "full").select("vertex", F.coalesce("__new", "label").alias("label")))


def strong_components(edges: DataFrame) -> DataFrame:
    """``vertex, component``: one of the vertices that reach each other stands for all of them.

    Every vertex sends a random number along the links.  Where the greatest one arrives that a vertex has sent itself, all vertices with
    this number that lead back to it are its component.  Links between different numbers join no component; the rest is treated again.
    """
    links, found, turn = _checkpoint(edges.select("src", "dst").where("src <> dst").distinct()), None, 0
    while not links.isEmpty():
        own = F.xxhash64(F.lit(turn), "vertex")
        colours = _spread(links, vertices_of(links).select("vertex", own.alias("label")))
        ends = [colours.select(F.col("vertex").alias(end), F.col("label").alias(f"__{end}")) for end in ("src", "dst")]
        links = _checkpoint(links.join(ends[0], "src").join(ends[1], "dst").where("__src = __dst").select("src", "dst"))
        roots = colours.where(F.col("label") == own).select("vertex", F.col("vertex").alias("label"))
        part = _spread(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), roots)
        done = part.select("vertex")
        for end in ("src", "dst"):
            links = links.join(done.withColumnRenamed("vertex", end), end, "left_anti")
        links, found, turn = _checkpoint(links), part if found is None else found.union(part), turn + 1
    vertices = vertices_of(edges)
    if found is None:
        return vertices.select("vertex", F.col("vertex").alias("component"))
    return vertices.join(found, "vertex", "left").select("vertex", F.coalesce("label", "vertex").alias("component"))


def transitive_closure(edges: DataFrame, block: int = 1024) -> DataFrame:
    """All (src, dst) pairs joined by a directed path of one or more edges.

    Vertices that reach each other reach the same ones, so paths are followed between
    strong components only: each round extends the pairs found in the previous one by
    one edge and keeps those not already known.  Then pairs of components become pairs
    of vertices, for ``block`` or so targets at a time.
    """
    edges = _checkpoint(edges.select("src", "dst").distinct().dropna())
    of = _checkpoint(strong_components(edges))
    ends = [of.select(F.col("vertex").alias(end), F.col("component").alias(f"__{end}")) for end in ("src", "dst")]
    between = edges.join(ends[0], "src").join(ends[1], "dst")
    # A link inside a component makes a cycle, or is a loop.
    new = closure = _checkpoint(between.select(F.col("__src").alias("src"), F.col("__dst").alias("dst")).distinct())
    step = closure.where("src <> dst").select(F.col("src").alias("__mid"), F.col("dst").alias("__to"))
    while not new.isEmpty():
        further = new.where("src <> dst").join(step, F.col("dst") == F.col("__mid")).select("src", F.col("__to").alias("dst")).distinct()
        new = _checkpoint(further.join(closure, ["src", "dst"], "left_anti"))
        closure = closure.union(new)
    blocks = of.groupBy(F.col("component").alias("__dst")).agg(F.ceil(F.count(F.lit(1)) / block).alias("__blocks"))
    targets = ends[1].join(blocks, "__dst").select("dst", "__dst", F.pmod(F.xxhash64("dst"), F.col("__blocks")).alias("__block"))
    pairs = closure.select(F.col("src").alias("__src"), F.col("dst").alias("__dst")).join(blocks, "__dst")
    pairs = pairs.join(ends[0], "__src").select("src", "__dst", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__blocks") - 1)).alias("__block"))
    return pairs.join(targets, ["__dst", "__block"]).select("src", "dst")


def neighbor_aggregate(edges: DataFrame) -> DataFrame:
    """Per account, followers with a larger id ("older") and their mean id; every edge row counts."""
    return (edges.where(F.col("src") > F.col("dst"))
            .groupBy(F.col("dst").alias("vertex"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("older_followers"), F.avg("src").alias("mean_age")))
