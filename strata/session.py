"""Session construction and shared storage locations.

Library functions never fix the master or hard-code paths: they receive a
SparkSession and folders from the caller.  ``shared_dir`` resolves working
folders (published tables, stream checkpoints, lineage checkpoints) under the
cluster-wide ``spark.checkpoint.dir`` so that every executor can reach them and
a lost executor never takes job state with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``master`` is left to spark-submit when None.  UTC is pinned because every
    event-time window in the library is defined on UTC boundaries.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set to a scratch folder only when unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    given; without it this raises, since executors cannot share a local folder.
    A local session without one (tests, a laptop) gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = configured or tempfile.mkdtemp(prefix="strata-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def shared_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint root, e.g. for a published store.

    ``fresh=True`` appends a unique suffix so a run never reuses another run's
    files (each run takes a new folder instead of clearing an old one).
    """
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, *parts) if parts else root
    if fresh:
        path = f"{path}-{uuid.uuid4().hex[:12]}"
    return path
