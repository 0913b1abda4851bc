"""Closable sessions over a stream whose events arrive out of order.

A session ends after a gap or at once on a close event.  Which events belong together is certain only when no earlier event can arrive any more, so each key
keeps the moments at which it had events until the watermark has passed them.  Keys are a user and an hour: a very active user is spread over many
tasks, and each key has at most an hour of moments.  Sessions that cross the hour come out in parts, which are joined when the result is read.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from strata.streaming.runtime import run_to_files

HOUR = 3600
PARTS = "user_id bigint, session_start timestamp, session_end timestamp, events bigint, closed boolean"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class SessionParts(StatefulProcessor):
    """Events per moment of one user and hour; sessions leave as soon as no event can change them."""

    def __init__(self, gap_us: int):
        self.gap = gap_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.moments = handle.getMapState("moments", "at long", "others long, closes long")

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            at = pd.to_datetime(batch["event_ts"], utc=True).dt.as_unit("us").astype("int64")
            new = Counter(zip(at.tolist(), (batch["event_type"] == "close").tolist(), strict=True))
            for moment in {m for m, _ in new}:
                others, closes = self.moments.getValue((moment,)) if self.moments.containsKey((moment,)) else (0, 0)
                self.moments.updateValue((moment,), (others + new[moment, False], closes + new[moment, True]))
            self.handle.registerTimer((int(at.min()) + self.gap) // 1000 + 1)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        done = []
        for session in self.sessions():
            start, end, _, closed, moments = session
            if end + (0 if closed else self.gap) >= passed:
                self.handle.registerTimer((end + self.gap) // 1000 + 1)
                break
            done.append(session)
        for moment in {m for s in done for m in s[4]}:
            self.moments.removeKey((moment,))
        if done:
            start, end, events, closed, _ = zip(*done, strict=True)
            yield pd.DataFrame({"user_id": key[0], "session_start": pd.to_datetime(start, unit="us", utc=True),
                                "session_end": pd.to_datetime(end, unit="us", utc=True), "events": events, "closed": closed})

    def sessions(self) -> Iterator[tuple[int, int, int, bool, list[int]]]:
        """``(start, end, events, closed, moments)`` of what is held, by time; at equal times, close events come last."""
        start = end = None
        events, moments = 0, []
        for (moment,), (others, closes) in sorted((tuple(k), tuple(v)) for k, v in self.moments.iterator()):
            if start is not None and moment - end > self.gap:
                yield start, end, events, False, moments
                start = None
            if start is None:
                start, events, moments = moment, 0, []
            end, events = moment, events + others + min(closes, 1)
            moments.append(moment)
            if closes:
                yield start, end, events, True, moments
                for _ in range(closes - 1):  # further close events are sessions of their own
                    yield moment, moment, 1, True, [moment]
                start = None
        if start is not None:
            yield start, end, events, False, moments


@contextmanager
def state_in_files(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, which map states and timers need."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def join_parts(parts: DataFrame, gap_seconds: float) -> DataFrame:
    """Whole sessions from parts that end at full hours.

    Only parts within a gap of the hour are put in order, at most a few for each user and hour.
    """
    gap, hour = int(gap_seconds * 1_000_000), HOUR * 1_000_000
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    parts = parts.withColumn("at_edge", (start % hour <= gap) | (~F.col("closed") & (hour - end % hour <= gap)))
    by_user = Window.partitionBy("user_id").orderBy("session_start", "session_end", "closed")
    goes_on = ~F.lag("closed").over(by_user) & (start - F.lag(end).over(by_user) <= gap)
    edge = (parts.where("at_edge").withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("session", F.sum("new").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "session").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                               F.sum("events").alias("events"), F.max("closed").alias("closed")))
    whole = parts.where("NOT at_edge").drop("at_edge").unionByName(edge.drop("session"))
    return whole.select("user_id", "session_start", "session_end",
                        F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1000).alias("duration_ms"), "events", "closed")


def stream_closable_sessions(stream: DataFrame, work: str, gap_seconds: float = 10.0, lateness: str = "7 hours") -> DataFrame:
    """Sessions per user that end after a gap of more than ``gap_seconds`` or on a close event, whatever the order of arrival within ``lateness``.

    A session is written once the watermark has passed it; later ones are held for the next start with the same ``work`` folder.
    """
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    keyed = (stream.where("user_id IS NOT NULL AND event_ts IS NOT NULL").withWatermark("event_ts", lateness)
             .select("user_id", F.floor(F.unix_seconds("event_ts") / HOUR).alias("hour"), "event_ts", "event_type"))
    parts = keyed.groupBy("user_id", "hour").transformWithStateInPandas(SessionParts(int(gap_seconds * 1_000_000)), PARTS, "Append", "EventTime")
    with state_in_files(stream.sparkSession):
        run_to_files(parts, sink, checkpoint)
    return join_parts(stream.sparkSession.read.schema(PARTS).parquet(sink), gap_seconds)
