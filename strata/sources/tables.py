"""Named Parquet tables in a data folder.

Every job reads its inputs through ``read_table`` so that the scan is lazy and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of ``<data_dir>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw feed with every column as text, as a delivered CSV export would be.

    Columns that the storage typed are cast back to text so downstream parsing
    sees exactly what a text feed carries.
    """
    df = read_table(spark, data_dir, name)
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def feed_files(raw: DataFrame) -> DataFrame:
    """The feed's current files, each a hash of its path, size and time of change."""
    return raw.select(F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")).distinct()


def feed_fingerprint(raw: DataFrame) -> str:
    """A name for the feed's current files."""
    return f"{(feed_files(raw).agg(F.bit_xor('file')).first()[0] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"
