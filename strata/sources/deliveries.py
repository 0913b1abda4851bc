"""Loading folders of files whose columns changed over time, with damaged files set aside."""

from __future__ import annotations

import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.collections import read_collection, write_collection

FILE = "__file"


def _readable(batches):
    """Files that have a valid end, where a Parquet file keeps its description."""
    from pyarrow import ArrowException
    from pyarrow.parquet import read_metadata

    for batch in batches:
        good = []
        for content in batch["content"]:
            try:
                read_metadata(io.BytesIO(content))
                good.append(True)
            except (ArrowException, OSError):
                good.append(False)
        yield pd.DataFrame({FILE: batch[FILE][good]})


def load_deliveries(spark: SparkSession, folder: str, store: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of all Parquet files below ``folder``, which has one folder for each delivery.

    ``rows`` has ``delivery`` and the given columns, null where a file lacks them; further columns are left out.  A file counts as damaged if it can't be
    read to its end; then none of its rows are taken.  ``rejects`` names these files with their deliveries.  Both are published in ``store`` as ``deliveries`` and
    ``rejected_files``.  A delivery's name is that of its folder, without a leading ``name=``.
    """
    files = spark.read.option("recursiveFileLookup", True).format("binaryFile").load(folder).select(F.col("_metadata.file_path").alias(FILE), "content")
    found = (spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).option("ignoreCorruptFiles", True).parquet(folder))
    has = {c.lower() for c in found.columns}
    rows = found.select(F.col("_metadata.file_path").alias(FILE), *[(F.col(f"`{c}`") if c.lower() in has else F.lit(None).cast("string")).alias(c) for c in columns])
    write_collection(rows, store, "deliveries_as_read")
    rows = read_collection(spark, store, "deliveries_as_read")
    # Without columns, only the row counts at the ends of the files are read.
    promised = found.select(F.col("_metadata.file_path").alias(FILE)).groupBy(FILE).agg(F.count("*").alias("promised"))
    arrived = rows.groupBy(FILE).agg(F.count("*").alias("arrived"))
    state = files.select(FILE).join(promised, FILE, "left").join(arrived, FILE, "left")
    cut_off = state.where("promised > coalesce(arrived, 0)").select(FILE)
    silent = files.join(state.where("promised IS NULL").select(FILE), FILE, "left_semi")  # empty or unreadable
    unreadable = silent.select(FILE).join(silent.mapInPandas(_readable, f"{FILE} string"), FILE, "left_anti")
    below = F.substring_index(FILE, f"/{folder.rstrip('/').split('/')[-1]}/", -1)
    name = F.regexp_replace(F.split_part(below, F.lit("/"), F.lit(1)), "^[^=]*=", "")
    write_collection(cut_off.union(unreadable).select(name.alias("delivery"), F.col(FILE).alias("file")), store, "rejected_files")
    rejects = read_collection(spark, store, "rejected_files")
    write_collection(rows.join(rejects.select(F.col("file").alias(FILE)), FILE, "left_anti").select(name.alias("delivery"), *columns), store, "deliveries")
    return read_collection(spark, store, "deliveries"), rejects
