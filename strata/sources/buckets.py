"""Tables stored by key, so that joins on it read both sides in place.

Each bucket is one sorted file with all rows of its keys.  Two tables with the same number of buckets are joined bucket by bucket, without a shuffle.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def store_by_key(df: DataFrame, store: str, name: str, key: str, buckets: int) -> DataFrame:
    """Replace table ``name`` in ``store`` by ``df``, in ``buckets`` files sorted by ``key``, and return it as stored.

    All rows are kept, those without a key as well.  The session's catalogue lists the table under its name and a digest of the store.
    """
    spark, table = df.sparkSession, f"{name}_{hashlib.sha1(store.encode()).hexdigest()[:10]}"
    rows = df.repartition(buckets, key)  # the same dealing as that of the buckets: each task writes one file
    rows.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", os.path.join(store, name)).saveAsTable(table)
    return spark.table(table)


def default_buckets(spark: SparkSession) -> int:
    """As many buckets as a shuffle has partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
