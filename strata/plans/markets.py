"""Market indicators of nations from customers and their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import read_table


def nation_indicator_snapshots(customers: DataFrame, orders: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Per nation and year: orders, orders per customer (with or without orders) and mean order value, beside the region.

    Orders are summed per customer and year before they meet the customers, so a busy customer is one row a year.
    """
    price = F.when(~F.isnan("o_totalprice"), F.col("o_totalprice"))
    yearly = (orders.where(F.col("o_orderdate").isNotNull())
              .groupBy(F.col("o_custkey").alias("c_custkey"), F.year("o_orderdate").alias("year"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum(price).alias("value"), F.count(price).alias("priced")))
    sums = (yearly.join(customers.select("c_custkey", "c_nationkey"), "c_custkey").groupBy("c_nationkey", "year")
            .agg(F.sum("orders").alias("orders"), F.sum("value").alias("value"), F.sum("priced").alias("priced")))
    people = customers.groupBy("c_nationkey").agg(F.count(F.lit(1)).alias("customers"))
    named = (nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left")
             .select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"), F.col("r_name").alias("region")))
    return (sums.join(people, "c_nationkey").join(named, "c_nationkey")
            .select("nation", "region", "year", "orders", (F.col("orders") / F.col("customers")).alias("orders_per_customer"),
                    F.try_divide("value", "priced").alias("mean_order_value")))


def nation_indicator_snapshots_job(spark, data_dir):
    return nation_indicator_snapshots(*[read_table(spark, data_dir, t) for t in ("customer", "orders", "nation", "region")])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

NATION_INDICATOR_SNAPSHOTS_SQL = """
SELECT n_name AS nation, r_name AS region, CAST(year(o_orderdate) AS INTEGER) AS year, count(*) AS orders,
       count(*) / (SELECT count(*) FROM customer x WHERE x.c_nationkey = n_nationkey) AS orders_per_customer,
       avg(o_totalprice) FILTER (WHERE NOT isnan(o_totalprice)) AS mean_order_value
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
WHERE o_orderdate IS NOT NULL GROUP BY n_nationkey, n_name, r_name, year(o_orderdate)
"""
