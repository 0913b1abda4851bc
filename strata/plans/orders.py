"""Orders and their lines, stored so that they meet without being moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.common import default_store
from strata.sources.buckets import default_buckets, store_by_key
from strata.sources.tables import read_table


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines and revenue of each order, 0 and null without lines; both tables are stored by order."""
    price = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    totals = lines.groupBy("l_orderkey").agg(F.count("*").alias("lines"), F.sum(price).alias("revenue"))
    joined = orders.join(totals.hint("merge"), F.col("o_orderkey") == F.col("l_orderkey"), "left")
    return joined.select("o_orderkey", "o_orderdate", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "revenue")


def order_line_store_job(spark, data_dir):
    store, buckets = default_store(spark, data_dir), default_buckets(spark)
    orders = store_by_key(read_table(spark, data_dir, "orders"), store, "orders_by_key", "o_orderkey", buckets)
    lines = store_by_key(read_table(spark, data_dir, "lineitem"), store, "lines_by_order", "l_orderkey", buckets)
    return order_totals(orders, lines)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

ORDER_LINE_STORE_SQL = """
SELECT o_orderkey, any_value(o_orderdate) AS o_orderdate, count(l_orderkey) AS lines, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM orders LEFT JOIN lineitem ON o_orderkey = l_orderkey GROUP BY o_orderkey
"""
