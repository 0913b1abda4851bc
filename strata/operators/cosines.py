"""Which columns of a sparse table are alike, such as pages with the same visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_columns(entries: DataFrame, row: str, column: str, least: float = 0.1, precision: float = 20_000.0) -> DataFrame:
    """``a, b, similarity``: pairs of columns with a cosine of at least ``least`` between the sets of rows they occur in.

    Rows that are shared are counted by joining entries on their row.  A column with more than ``precision`` rows takes part with a sample of them, smaller
    the more it has, and each shared row counts for those left out.  So popular columns cost little more than others, and a pair with cosine s is
    counted over about ``precision * s`` rows: with the given values, its error is 2 % as a rule.  Pairs of smaller columns are exact.  The sample follows from the
    entries themselves, so it is the same on any partitioning.  Repeated entries count once; those without row or column are left out.
    """
    entries = entries.select(F.col(row).alias("row"), F.col(column).alias("column")).dropna().distinct()
    sizes = entries.groupBy("column").agg(F.count("*").cast("double").alias("size"))
    kept = F.least(F.lit(1.0), F.sqrt(precision / F.col("size")))
    chance = F.pmod(F.xxhash64("row", "column"), F.lit(1 << 40)) / float(1 << 40)
    sample = entries.join(sizes, "column").withColumn("kept", kept).where(chance < F.col("kept"))
    left, right = (sample.select("row", *[F.col(c).alias(f"{c}_{side}") for c in ("column", "size", "kept")]) for side in "ab")
    # No more rows can be shared than the smaller column has.
    close = F.least("size_a", "size_b") >= (least / 1.2) ** 2 * F.greatest("size_a", "size_b")
    pairs = left.join(right, (left["row"] == right["row"]) & (F.col("column_a") < F.col("column_b")) & close)
    cosine = F.sum(1 / (F.col("kept_a") * F.col("kept_b"))) / F.sqrt(F.first("size_a") * F.first("size_b"))
    return (pairs.groupBy(F.col("column_a").alias("a"), F.col("column_b").alias("b")).agg(cosine.alias("similarity")).where(F.col("similarity") >= least))
