"""Ordered patterns that many keys share, such as pages viewed one after the other.

The first match of a pattern in a sequence ends at one event.  An event at which no short pattern ends first can be left out without losing any
pattern.  So a key with millions of events keeps a few hundred, and its sequence fits into one row.  The thinning runs twice: by key and stretch of time,
which spreads a very active key over many tasks, then by key over what is left.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_unreachable(key: list[str], item: str, longest: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Keep events at which a pattern of up to ``longest`` items can end first; rows come sorted by ``key`` and time.

    An item that follows a pattern is found at its next occurrence.  So the shortest pattern that ends first at an event is one longer than the shortest that ends
    between the item's previous occurrence and the event; there is only one number to remember for each item.
    """
    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, shortest = None, {}
        for batch in batches:
            keep = []
            for owner, value in zip(zip(*(batch[k] for k in key), strict=True), batch[item], strict=True):
                if owner != current:
                    current, shortest = owner, {}
                size = 1 + shortest.get(value, 0)
                keep.append(size <= longest)
                if size <= longest:
                    for other, least in shortest.items():
                        if size < least:
                            shortest[other] = size
                shortest[value] = size
            yield batch[keep]

    return thin


def frequent_sequences(events: DataFrame, key: str, ts: str, item: str, share: float = 0.1, longest: int = 10, hours: int = 1) -> DataFrame:
    """``items, keys``: lists of up to ``longest`` items that at least ``share`` of all keys have in that order, and how many have them.

    Other items may lie between; an item may recur.  Events at the same time are taken in binary order of their items.  Events without key, time or item
    are left out, and so are keys that have no other.  Without events there are no patterns.
    """
    events = events.select(F.col(key).alias("key"), F.col(ts).alias("ts"), F.col(item).alias("item")).dropna()
    least = math.ceil(Fraction(str(share)) * events.agg(F.count_distinct("key")).first()[0])
    frequent = events.groupBy("item").agg(F.count_distinct("key").alias("keys")).where(F.col("keys") >= max(least, 1)).select("item")
    events = events.join(frequent, "item").select("key", F.floor(F.unix_seconds("ts") / (3600 * hours)).alias("stretch"), "ts", "item")
    for by in (["key", "stretch"], ["key"]):
        events = (events.repartition(*by).sortWithinPartitions(*by, "ts", "item")
                  .mapInPandas(drop_unreachable(by, "item", longest), events.schema))
    steps = F.array_sort(F.collect_list(F.struct("ts", "item")))
    sequences = events.groupBy("key").agg(F.transform(steps, lambda s: F.array(s["item"])).alias("sequence")).select("sequence").persist()
    try:
        count = sequences.count()
        if not count:
            return events.select(F.array("item").alias("items"), F.lit(0).cast("long").alias("keys")).limit(0)
        # The support is a share of the sequences given; half a key less keeps rounding from moving the limit.
        found = PrefixSpan(minSupport=(least - 0.5) / count, maxPatternLength=longest).findFrequentSequentialPatterns(sequences)
        return found.select(F.flatten("sequence").alias("items"), F.col("freq").alias("keys"))
    finally:
        sequences.unpersist()
