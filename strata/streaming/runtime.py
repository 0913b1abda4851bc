"""Running Structured Streaming jobs with restartable, exactly-once sinks.

Streams read a folder of files as they arrive and keep their progress and
operator state in a checkpoint folder on shared storage, so a stopped or
failed query resumes where it left off.

Sinks:

* append streams write to a Parquet file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* running sums use ``foreachBatch``: each micro-batch writes its own sums under ``batch_id=<n>``, replacing that folder if the
  batch is replayed after a failure, so nothing is counted twice.  They need no state and no watermark, so rows count however late they come.
  At the end of a run the sums of all batches so far are stored as one table, and a read goes through that table and newer batches only.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream over the files of ``folder`` (optionally those matching ``file_glob``), oldest first."""
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", False)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def run_to_files(stream: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet file sink; with ``available_now`` process what exists and stop."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def write_batch_once(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``; a replay replaces the same folder."""
    batch.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hand each micro-batch of the available input to ``handle``."""
    query = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()


class RunningSums:
    """Sums by key over all micro-batches, kept in a folder.

    ``sums`` are the names of the columns that are added up; all others are keys.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, sums: tuple[str, ...]):
        self.spark, self.folder, self.schema, self.sums = spark, folder, schema, sums

    def add(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, batch_id, os.path.join(self.folder, "batches"))

    def _stored(self) -> tuple[int, DataFrame | None]:
        """The last batch that the stored table holds, and the table; it has two places, of which the older is written next."""
        best = (-1, None)
        for place in ("a", "b"):
            path = os.path.join(self.folder, place)
            if path_exists(self.spark, os.path.join(path, "_SUCCESS")):
                table = self.spark.read.schema(f"{self.schema}, through long, place string").parquet(path)
                through = table.agg(F.max("through")).first()[0]
                best = max(best, (-1 if through is None else through, table), key=lambda x: x[0])
        return best

    def total(self, through: int | None = None) -> DataFrame:
        """One row per key; with ``through``, as of that batch."""
        stored, table = self._stored()
        batches = os.path.join(self.folder, "batches")
        rows = self.spark.createDataFrame([], self.schema)
        names = rows.columns
        if through is not None and stored > through:
            stored, table = -1, None
        if table is not None:
            rows = table.select(names)
        if path_exists(self.spark, batches):
            new = self.spark.read.schema(f"{self.schema}, batch_id long").parquet(batches).where(F.col("batch_id") > stored)
            rows = rows.union((new if through is None else new.where(F.col("batch_id") <= through)).select(names))
        keys = [c for c in names if c not in self.sums]
        return rows.groupBy(keys).agg(*[F.sum(c).alias(c) for c in self.sums]).select(names)

    def store(self) -> None:
        """Bring the stored table up to the last batch."""
        stored, table = self._stored()
        batches = os.path.join(self.folder, "batches")
        if not path_exists(self.spark, batches):
            return
        last = self.spark.read.schema(f"{self.schema}, batch_id long").parquet(batches).agg(F.max("batch_id")).first()[0]
        if last is not None and last > stored:
            place = "b" if table is not None and table.select("place").first()[0] == "a" else "a"
            self.total().withColumns({"through": F.lit(last), "place": F.lit(place)}).write.mode("overwrite").parquet(os.path.join(self.folder, place))


def run_sums(stream: DataFrame, work: str, batch_sums: Callable[[DataFrame], DataFrame], schema: str, sums: tuple[str, ...]) -> DataFrame:
    """Add up ``batch_sums`` of all micro-batches, those of earlier runs with the same ``work`` folder included."""
    running = RunningSums(stream.sparkSession, os.path.join(work, "sums"), schema, sums)
    run_batches(stream, os.path.join(work, "checkpoint"), lambda batch, batch_id: running.add(batch_sums(batch), batch_id))
    running.store()
    return running.total()
