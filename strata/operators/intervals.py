"""Joining points to the intervals that hold them, as an equality join.

Time is cut into blocks of 1, 2, 4, ... units.  An interval takes the largest size that is no longer than itself, so it touches three blocks at most.  A point
lies in one block of each size that any interval takes: a single one if all are about as long.  Spark shuffles both sides by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_intervals(points: DataFrame, intervals: DataFrame, at: str, first: str, last: str, on: tuple[str, ...] = ()) -> DataFrame:
    """All pairs of a point and an interval with ``first <= at <= last`` and equal values in the columns ``on``.

    The three are whole numbers, such as days or seconds.  Rows without them, and intervals that end before they begin, have no partner.
    Other columns of both sides follow; their names must differ.
    """
    begin, end = F.col(first).cast("bigint"), F.col(last).cast("bigint")
    intervals = intervals.where(begin <= end).withColumn("level", F.length(F.bin(end - begin + 1)) - 1)
    levels = sorted(row.level for row in intervals.select("level").distinct().collect()) or [0]  # 64 at most
    place = F.col(at).cast("bigint")
    in_blocks = F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright(place, k).alias("block")) for k in levels])
    points = points.where(F.col(at).isNotNull()).select("*", F.inline(in_blocks))
    touched = F.sequence(*[F.call_function("shiftright", side, F.col("level")) for side in (begin, end)])
    pairs = points.join(intervals.withColumn("block", F.explode(touched)), [*on, "level", "block"])
    return pairs.where(F.col(at).between(F.col(first), F.col(last))).drop("level", "block")
