"""Helpers shared by the report jobs: where published tables live."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata import __version__
from strata.session import shared_dir
from strata.sources.collections import write_collection
from strata.sources.tables import feed_fingerprint, read_table
from strata.streaming.runtime import path_exists


def default_store(spark: SparkSession, data_dir: str) -> str:
    """Store for tables published from ``data_dir``, under the shared checkpoint root.

    One store per input folder, so jobs run over different inputs never read
    each other's published tables.  Where ``spark.checkpoint.dir`` is set, the
    store outlives the session.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return os.path.join(configured, "store", tag) if configured else shared_dir(spark, "store", tag)


def published_reports(spark: SparkSession, data_dir: str, publish: Callable[[SparkSession, str, str], DataFrame], table: str) -> str:
    """The store holding what ``publish(spark, data_dir, store)`` makes of ``table``.

    The job runs only if its reports of the table's current files don't exist yet.  Each set of files has its own
    store, counted as complete once its last entry is written, so an interrupted run is repeated and never read.
    """
    files = feed_fingerprint(read_table(spark, data_dir, table))
    store = os.path.join(default_store(spark, data_dir), publish.__name__, f"{__version__}-{files}")
    if not path_exists(spark, os.path.join(store, "complete", "_SUCCESS")):
        publish(spark, data_dir, store)
        write_collection(spark.createDataFrame([(table,)], "input string"), store, "complete")
    return store


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate files (never reused)."""
    return shared_dir(spark, "scratch", name, fresh=True)
