"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in random order.  A document's
virtual finish time is the number of words its source has served by then,
divided by the source's target; all queues are served side by side in the order
of these times until the total budget is spent.  Since no target is above what
its queue holds, the budget ends exactly at virtual time 1, in the middle of
one document per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: Pieces of each queue whose sums are added up separately, so that a large source spreads over many tasks.
QUEUE_PIECES = 4096


def quoted(column: str) -> str:
    """A column's name as Spark reads it, points and all."""
    return "`" + column.replace("`", "``") + "`"


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than blanks and line breaks; null has none."""
    return F.coalesce(F.regexp_count(F.col(quoted(text)), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source: ``(source, source_size, target)``.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in order of their names, null
    last, weigh as ``weights`` says, which repeat.  Together they get ``budget`` times all words; a target
    stops at ``most`` times its source's size and the excess goes to the others by weight.  The windows
    run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = (sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    # By ascending cap per weight: a source is at its cap if even the share of those not yet capped exceeds it.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rows = rows.withColumn("total", F.sum("source_size").over(everything) * F.lit(float(budget)))
    rows = rows.withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    rows = rows.withColumn("capped", F.col("level") * F.col("weight") >= F.col("cap"))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    return rows.select("source", "source_size", F.when(F.col("capped"), F.col("cap"))
                       .otherwise(left * F.col("weight") / open_weight).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, passes: int = 2, seed: int = 7,
                text: str = "text", source: str = "source") -> DataFrame:
    """Add what a mix of ``docs`` takes from each row: ``size, source_size, target, taken, finish_time``.

    ``taken`` counts words over all ``passes`` through the source's queue; the document in service when
    the budget ends is taken in part.  ``finish_time`` is the virtual finish time of the first taking, null
    if the source has no words.  The order within a source follows a hash of the row and ``seed``, so
    reruns agree and rows that are equal are interchangeable.  Null texts and texts without words have
    size 0; a null source is a source.  Columns of ``docs`` with the names of added ones are replaced.
    """
    added = ("size", "source_size", "target", "taken", "finish_time")
    kept = [c for c in docs.columns if c.lower() not in added or c in (text, source)]
    rows = docs.select(*map(quoted, kept)).withColumns({
        "__size": word_count(text), "__source": F.col(quoted(source)),
        "__turn": F.xxhash64(F.lit(seed), *[F.col(quoted(c)) for c in ("doc_id", text, source) if c in kept])})
    rows = rows.withColumn("__piece", F.pmod(F.shiftright("__turn", 32), F.lit(QUEUE_PIECES)))
    pieces = (rows.groupBy("__source", "__piece").agg(F.sum("__size").alias("__words"))
              .withColumn("__before", F.sum("__words").over(
                  Window.partitionBy("__source").orderBy("__piece")) - F.col("__words")))
    pieces = pieces.checkpoint()  # read twice below; at most QUEUE_PIECES rows per source
    targets = source_targets(pieces.groupBy(F.col("__source").alias("source")).agg(F.sum("__words").alias("source_size")),
                             weights, budget, float(passes))
    starts = pieces.join(targets, F.col("__source").eqNullSafe(F.col("source"))).select(
        F.col("__source").alias("__s"), F.col("__piece").alias("__p"), F.col("__before").alias("__before"),
        F.col("source_size").alias("__total"), F.col("target").alias("__target"))
    queue = Window.partitionBy("__source", "__piece").orderBy("__turn", "__size").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("__served", F.sum("__size").over(queue))
            .join(starts, F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__piece") == F.col("__p")))
            .withColumn("__start", F.col("__before") + F.col("__served") - F.col("__size")))
    goal, taken = F.round("__target").cast("long"), F.lit(0)
    for k in range(passes):
        room = goal - F.col("__start") - F.col("__total") * k
        taken = taken + F.greatest(F.lit(0), F.least(F.col("__size"), room))
    return rows.select(*[F.col(quoted(c)) for c in kept if c.lower() not in added], F.col("__size").alias("size"),
                       F.col("__total").alias("source_size"), F.col("__target").alias("target"),
                       taken.cast("long").alias("taken"),
                       F.when(F.col("__target") > 0, (F.col("__start") + F.col("__size")) / F.col("__target")).alias("finish_time"))


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The documents a mix takes, sorted over all partitions in the order in which their queues serve them."""
    return mix_sources(docs, **options).where("taken > 0").orderBy("finish_time", "doc_id")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents by source weights 3, 1, 2 takes from each of them."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "finish_time")
