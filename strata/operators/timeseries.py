"""Per-key ordered computations that stay parallel under a hot key.

Both operators here are sequential in time within a key (the last value at or
before a moment; gap-based sessions).  A window partitioned by the key alone
would send all rows of a very active key to one task.  Instead rows are
partitioned by (key, time bucket): the sequential work runs inside each
bucket, and only one summary row per (key, bucket) travels through a second,
per-key pass that carries state across bucket boundaries.  That pass sees at
most (time span / bucket size) rows per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))


def asof_last(probes: DataFrame, series: DataFrame, key: str, ts: str, value: str,
              bucket_seconds: int = 3600) -> DataFrame:
    """For each probe row, the series row of the same key with the greatest ``ts`` not after it.

    Among series rows at the same time the greatest ``value`` wins.  Every
    probe row is kept (repeats too); ``last_value`` / ``last_ts`` are NULL
    when the key has no earlier series row.
    """
    s = series.select(F.col(key).alias("__k"), F.col(ts).alias("__ts"), F.lit(0).alias("__kind"),
                      F.col(value).alias("__v"))
    p = probes.select(F.col(key).alias("__k"), F.col(ts).alias("__ts"), F.lit(1).alias("__kind"),
                      F.lit(None).cast(series.schema[value].dataType).alias("__v"))
    rows = s.unionByName(p).withColumn("__b", _bucket(F.col("__ts"), bucket_seconds))
    hit = F.when(F.col("__kind") == 0, F.struct(F.col("__ts").alias("ts"), F.col("__v").alias("v")))
    within = (Window.partitionBy("__k", "__b").orderBy("__ts", "__kind", "__v")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("__hit", F.last(hit, ignorenulls=True).over(within))
    per_bucket = (rows.groupBy("__k", "__b")
                  .agg(F.max(hit).alias("__bucket_last")))
    before = Window.partitionBy("__k").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("__k", "__b", F.last("__bucket_last", ignorenulls=True).over(before).alias("__prev"))
    out = (rows.where(F.col("__kind") == 1).join(carried, ["__k", "__b"], "left")
           .select(F.col("__k").alias(key), F.col("__ts").alias(ts),
                   F.coalesce("__hit", "__prev").alias("__m")))
    return out.select(key, ts, F.col("__m.v").alias("last_value"), F.col("__m.ts").alias("last_ts"))


def gap_sessions(events: DataFrame, key: str, ts: str, gap_seconds: float,
                 close: Column | None = None, bucket_seconds: int = 3600) -> DataFrame:
    """Gap-based sessions per key, optionally also ended by a close event.

    Rows are ordered by ``ts`` (close events after others at the same time).
    A session starts at a key's first event, after a gap of more than
    ``gap_seconds`` from the previous event, or after a close event; a close
    event belongs to the session it ends.  Returns one row per session: key,
    ``start``, ``end`` (last event time), ``events`` and ``closed``.
    ``bucket_seconds`` must be at least the gap.
    """
    if bucket_seconds < gap_seconds:
        raise ValueError("bucket_seconds must be at least gap_seconds")
    is_close = (close if close is not None else F.lit(False))
    e = events.select(F.col(key).alias("__k"), F.col(ts).alias("__ts"),
                      F.coalesce(is_close, F.lit(False)).alias("__close"))
    e = e.withColumn("__b", _bucket(F.col("__ts"), bucket_seconds))
    order = Window.partitionBy("__k", "__b").orderBy("__ts", F.col("__close").cast("int"))
    prev_ts = F.lag("__ts").over(order)
    prev_close = F.lag("__close").over(order)
    gap_us = F.lit(int(gap_seconds * 1_000_000))
    new = (prev_ts.isNull() | ((F.unix_micros("__ts") - F.unix_micros(prev_ts)) > gap_us) | prev_close)
    e = e.withColumn("__new", new.cast("int"))
    e = e.withColumn("__l", F.sum("__new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = (e.groupBy("__k", "__b", "__l")
             .agg(F.min("__ts").alias("__first"), F.max("__ts").alias("__last"),
                  F.count(F.lit(1)).alias("__n"),
                  F.max_by("__close", F.struct(F.col("__ts"), F.col("__close").cast("int"))).alias("__closed")))
    # One summary row per (key, bucket): its first and last local sessions.
    buckets = (local.groupBy("__k", "__b")
               .agg(F.max("__l").alias("__nl"),
                    F.min_by("__first", "__l").alias("__head_first"),
                    F.max_by(F.struct("__last", "__closed"), "__l").alias("__tail")))
    by_key = Window.partitionBy("__k").orderBy("__b")
    prev_tail = F.lag("__tail").over(by_key)
    prev_b = F.lag("__b").over(by_key)
    prev_nl = F.lag("__nl").over(by_key)
    continues = (prev_tail.isNotNull() & ~prev_tail["__closed"]
                 & ((F.unix_micros("__head_first") - F.unix_micros(prev_tail["__last"])) <= gap_us))
    marker = (F.when(~continues, F.struct(F.col("__b").alias("b"), F.lit(1).cast("long").alias("l")))
              .when(prev_nl > 1, F.struct(prev_b.alias("b"), prev_nl.cast("long").alias("l"))))
    buckets = buckets.withColumn("__marker", marker)
    buckets = buckets.withColumn("__origin", F.last("__marker", ignorenulls=True).over(
        by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    j = local.join(buckets.select("__k", "__b", "__origin"), ["__k", "__b"])
    gid = F.when(F.col("__l") == 1, F.col("__origin")).otherwise(
        F.struct(F.col("__b").alias("b"), F.col("__l").cast("long").alias("l")))
    j = j.withColumn("__gid", gid)
    sessions = (j.groupBy("__k", "__gid")
                .agg(F.min("__first").alias("start"), F.max("__last").alias("end"),
                     F.sum("__n").cast("bigint").alias("events"),
                     F.max_by("__closed", F.struct("__b", "__l")).alias("closed")))
    return sessions.select(F.col("__k").alias(key), "start", "end", "events", "closed")
