"""Published collections: named tables that one job writes and later jobs read.

A *store* is a folder (on shared storage) holding one sub-folder per
collection.  Writes replace the whole collection atomically from the reader's
point of view (Spark's overwrite commit protocol), so re-running a job on the
same input leaves identical tables.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Read-side stand-in for an empty unquoted CSV field: only such fields read as
# NULL, while a quoted empty field reads back as empty text.
CSV_NULL_MARKER = "\u0000"


def collection_path(store: str, name: str) -> str:
    return os.path.join(store, name)


def write_collection(df: DataFrame, store: str, name: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> str:
    """Replace the collection ``name`` in ``store`` with ``df``; returns its path."""
    path = collection_path(store, name)
    df.write.format(fmt).options(**(options or {})).mode("overwrite").save(path)
    return path


def read_collection(spark: SparkSession, store: str, name: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Load a collection written by ``write_collection``."""
    return spark.read.format(fmt).options(**(options or {})).load(collection_path(store, name))


def check_unique_names(names: Iterable[str]) -> list[str]:
    """Raise when two reports target the same collection name."""
    seen: set[str] = set()
    out = []
    for name in names:
        if name in seen:
            raise ValueError(f"two reports target the same collection: {name!r}")
        seen.add(name)
        out.append(name)
    return out


def publish_reports(reports: list[tuple[str, DataFrame]], store: str,
                    base: DataFrame | None = None, fmt: str = "parquet", parallel: int = 4) -> dict[str, str]:
    """Write many reports derived from one base table, each under its own name.

    The shared ``base`` is persisted for the length of the publish so the
    reports are computed from one read of the input rather than one read each;
    blocks lost with an executor are recomputed from the lineage.  Up to
    ``parallel`` writes are submitted at once, so small reports share the
    cluster instead of queueing.  Duplicate target names are rejected before
    anything is written, so no report can silently overwrite another.
    """
    from concurrent.futures import ThreadPoolExecutor

    check_unique_names(name for name, _ in reports)
    if base is not None:
        base.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {name: pool.submit(write_collection, df, store, name, fmt) for name, df in reports}
            return {name: f.result() for name, f in futures.items()}
    finally:
        if base is not None:
            base.unpersist()


def export_report_csv(df: DataFrame, path: str) -> str:
    """Quoted CSV extract for reporting tools.

    Header line, every value quoted with embedded quotes doubled, NULL written
    as an empty *unquoted* field so it stays distinct from empty text.  Spark's
    CSV writer quotes NULLs too when quoting everything, so the lines are built
    with column expressions and each output file gets its header line prepended
    as its partition is written.
    """
    def field(c: str):
        text = F.col(c).cast("string")
        return F.when(text.isNull(), F.lit("")).otherwise(
            F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')))

    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    lines = df.select(F.concat_ws(",", *[field(c) for c in df.columns]).alias("value"))

    def with_header(batches):
        import pandas as pd
        yield pd.DataFrame({"value": [header]})
        yield from batches

    lines.mapInPandas(with_header, "value string").write.mode("overwrite").text(path)
    return path


def read_report_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an extract written by ``export_report_csv`` back with its schema."""
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("multiLine", True)  # values may hold line breaks
            .option("nullValue", CSV_NULL_MARKER).csv(path))


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      mode: str = "overwrite") -> str:
    """Partitioned table; in overwrite mode only partitions present in ``df`` are replaced.

    ``partitionOverwriteMode=dynamic`` is set on the write itself so a rerun with
    input covering some years leaves the other years' folders untouched.  Rows
    are first gathered by partition value; Spark splits large values and joins
    small ones, so the number of files follows the size of the data.
    """
    df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    (df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))
    return path


def jdbc_read(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel read of a relational table: one range query per partition."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    return reader.load()


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batch_size: int = 10000, properties: dict[str, str] | None = None) -> None:
    """Write ``df`` into a relational table, one connection per partition."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
