"""Ranking without funnelling a whole table through one task.

A window with no PARTITION BY sends every row to one task.  These operators
avoid that:

* ``rank_by_value`` ranks rows of a table by one value.  It first counts rows
  per distinct value (a map-side combined aggregate), ranks the distinct
  values, and joins the ranks back.  For ranking counts the distinct values are
  few (at most about sqrt(2N) for N rows), so only that small table is ordered
  in one place.
* ``top_k_per_group`` keeps the first k rows of each group in two phases: first
  within (group, salt) buckets, then among the at most k x buckets survivors of
  each group.  A hot group is therefore spread over many tasks, and the result
  is exact because the top k of a union is the top k of the per-part top k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by_value(df: DataFrame, value: str, descending: bool = True,
                  rank_col: str = "rank", dense_col: str | None = None) -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a better value (ties share), and optionally a dense rank."""
    ties = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__ties"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    # Ordered over the distinct values only.
    w = Window.orderBy(order)
    ranked = ties.select(
        value,
        (F.coalesce(F.sum("__ties").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int").alias(rank_col),
        *([F.row_number().over(w).cast("int").alias(dense_col)] if dense_col else []))
    return df.join(ranked, value, "left")


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_cols: list[str] | None = None,
                    buckets: int = 64) -> DataFrame:
    """First ``k`` rows of each group under ``order`` (a total order), with their rank 1..k.

    ``salt_cols`` (default: all columns) spread each group over ``buckets``
    partial top-k computations before the final per-group ranking.
    """
    salt_cols = salt_cols or df.columns
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    w1 = Window.partitionBy(*by, "__salt").orderBy(*order)
    partial = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__salt")
    w2 = Window.partitionBy(*by).orderBy(*order)
    return (partial.withColumn(rank_col, F.row_number().over(w2).cast("int"))
            .where(F.col(rank_col) <= k))
