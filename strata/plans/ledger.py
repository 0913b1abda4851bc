"""Monthly ledger jobs: profit statements, good and bad months, period comparisons.

Every per-unit computation is a window partitioned by business unit, so each
window holds one unit's months (at most twelve a year) and the work spreads
over as many tasks as there are units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import month_name
from strata.operators.distributions import column_profile
from strata.plans.common import default_store
from strata.sources.collections import publish_reports, read_collection
from strata.sources.tables import read_table

TAX_RATE = 0.3
KEYS = ["unit_id", "year", "month"]


def profit_statement(ledger: DataFrame, tax: float = TAX_RATE) -> DataFrame:
    """Profit, after-tax profit (losses shrink too) and margin per unit and month.

    Copies of a (unit, year, month) row count once.
    """
    rows = ledger.dropDuplicates(KEYS)
    profit = F.col("revenue") - F.col("expenses")
    after_tax = profit * F.lit(1.0 - tax)
    margin = F.when(F.col("revenue") != 0, after_tax / F.col("revenue"))
    return rows.select("unit_id", "year", "month", "revenue", "expenses", profit.alias("profit"),
                       after_tax.alias("profit_after_tax"), margin.alias("margin"))


def classify_months(statement: DataFrame) -> DataFrame:
    """Good and bad months against the unit-year mean after-tax profit."""
    baseline = F.avg("profit_after_tax").over(Window.partitionBy("unit_id", "year"))
    p = F.col("profit_after_tax")
    return (statement.withColumn("baseline", baseline)
            .select("unit_id", "year", "month", month_name("month").alias("month_name"),
                    "profit_after_tax", "baseline",
                    F.when(p.isNotNull(), p > F.col("baseline")).alias("good"),
                    F.when(p.isNotNull(), p < F.col("baseline")).alias("bad")))


def best_worst_month(statement: DataFrame) -> DataFrame:
    """Best and worst month of each unit-year; ties go to the earliest month."""
    p = F.col("profit_after_tax")
    data = statement.where(p.isNotNull())
    best = F.max_by(F.struct(F.col("month"), p), F.struct(p, -F.col("month")))
    worst = F.min_by(F.struct(F.col("month"), p), F.struct(p, F.col("month")))
    return (data.groupBy("unit_id", "year").agg(best.alias("b"), worst.alias("w"))
            .select("unit_id", "year", F.col("b.month").alias("best_month"),
                    F.col("b.profit_after_tax").alias("best_profit"),
                    F.col("w.month").alias("worst_month"), F.col("w.profit_after_tax").alias("worst_profit")))


def _unit_order():
    return Window.partitionBy("unit_id").orderBy("year", "month")


def ledger_month_over_month(statement: DataFrame) -> DataFrame:
    prev = F.lag("revenue").over(_unit_order())
    change = F.col("revenue") - F.col("prev_revenue")
    return (statement.withColumn("prev_revenue", prev)
            .select("unit_id", "year", "month", "revenue", "prev_revenue", change.alias("change"),
                    F.when(F.col("prev_revenue") != 0, change / F.col("prev_revenue")).alias("pct_change")))


def ledger_rolling_revenue(statement: DataFrame) -> DataFrame:
    """Trailing three calendar months' mean revenue, running yearly total and maximum."""
    index = F.col("year") * 12 + F.col("month") - 1
    trailing = Window.partitionBy("unit_id").orderBy(index).rangeBetween(-2, 0)
    year_so_far = (Window.partitionBy("unit_id", "year").orderBy("month")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return statement.select("unit_id", "year", "month",
                            F.avg("revenue").over(trailing).alias("rolling_avg"),
                            F.sum("revenue").over(year_so_far).alias("running_total"),
                            F.max("revenue").over(year_so_far).alias("running_max"))


def ledger_fill_forward(statement: DataFrame) -> DataFrame:
    carried = F.last("revenue", ignorenulls=True).over(
        _unit_order().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return statement.select("unit_id", "year", "month", carried.alias("revenue_filled"),
                            F.col("revenue").isNull().alias("filled"))


def ledger_subtotals(statement: DataFrame) -> DataFrame:
    """Totals per (unit, year), subtotals per unit and a grand total, from one rollup."""
    agg = statement.rollup("unit_id", "year").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
        (F.grouping("unit_id") + F.grouping("year")).alias("level"))
    return agg.select("unit_id", "year", F.col("level").cast("int"), "revenue", "profit")


def revenue_forecast(statement: DataFrame, year: int = 2023, memory: float = 0.5, prior: float = 3.0) -> DataFrame:
    """Expected revenue of each unit and month of ``year`` from the years before, beside the recorded one.

    A month's season is its mean share of a unit's usual month, over all units.  A unit's level is fitted to its own months,
    a year counting ``memory`` times as much as the next.  What its own January, say, was above or below that is added in part: the mean of n years
    counts n / (n + ``prior``).  Units without any revenue before ``year`` are left out; all others get twelve months.
    """
    past = statement.where((F.col("year") < year) & F.col("revenue").isNotNull()).select("unit_id", "year", "month", "revenue")
    usual = F.avg("revenue").over(Window.partitionBy("unit_id", "year"))
    season = past.withColumn("usual", usual).where("usual > 0").groupBy("month").agg(F.avg(F.col("revenue") / F.col("usual")).alias("season"))
    season = F.broadcast(season)  # twelve rows
    past = past.join(season, "month", "left").fillna(1.0, ["season"])
    r, s, w = F.col("revenue"), F.col("season"), F.pow(F.lit(memory), F.lit(year - 1) - F.col("year"))
    levels = past.groupBy("unit_id").agg(F.coalesce(F.try_divide(F.sum(w * r * s), F.sum(w * s * s)), F.avg(r)).alias("level"))
    own = past.join(levels, "unit_id").groupBy("unit_id", "month").agg((F.sum(r - F.col("level") * s) / (F.count(r) + prior)).alias("own"))
    months = levels.select("unit_id", "level", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    came = statement.where(F.col("year") == year).select("unit_id", "month", "revenue")
    return (months.join(season, "month", "left").join(own, ["unit_id", "month"], "left").join(came, ["unit_id", "month"], "left")
            .select("unit_id", "month", (F.col("level") * F.coalesce(s, F.lit(1.0)) + F.coalesce("own", F.lit(0.0))).alias("forecast"), "revenue"))


def ledger_profile(ledger: DataFrame) -> DataFrame:
    return column_profile(ledger, ["revenue", "expenses"])


def run_ledger_report(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Statement, good and bad months and extremes, published together; returns the classification."""
    store = store or default_store(spark, data_dir)
    statement = profit_statement(read_table(spark, data_dir, "ledger_months"))
    publish_reports([("profit_statement", statement),
                     ("classify_months", classify_months(statement)),
                     ("best_worst_month", best_worst_month(statement))], store, base=statement)
    return read_collection(spark, store, "classify_months")


# ---------------------------------------------------------------- entry points over a data folder

def load_statement(spark, data_dir):
    return profit_statement(read_table(spark, data_dir, "ledger_months"))


def profit_statement_job(spark, data_dir):
    return load_statement(spark, data_dir)


def classify_months_job(spark, data_dir):
    return classify_months(load_statement(spark, data_dir))


def best_worst_month_job(spark, data_dir):
    return best_worst_month(load_statement(spark, data_dir))


def ledger_month_over_month_job(spark, data_dir):
    return ledger_month_over_month(load_statement(spark, data_dir))


def ledger_rolling_revenue_job(spark, data_dir):
    return ledger_rolling_revenue(load_statement(spark, data_dir))


def ledger_fill_forward_job(spark, data_dir):
    return ledger_fill_forward(load_statement(spark, data_dir))


def ledger_subtotals_job(spark, data_dir):
    return ledger_subtotals(load_statement(spark, data_dir))


def ledger_profile_job(spark, data_dir):
    return ledger_profile(read_table(spark, data_dir, "ledger_months"))


def revenue_forecast_job(spark, data_dir):
    return revenue_forecast(load_statement(spark, data_dir))


def ledger_report_job(spark, data_dir):
    return run_ledger_report(spark, data_dir)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

PROFIT_STATEMENT_SQL = """
SELECT unit_id, year, month, revenue, expenses, revenue - expenses AS profit,
       (revenue - expenses) * (1 - 0.3) AS profit_after_tax,
       (revenue - expenses) * (1 - 0.3) / nullif(revenue, 0) AS margin
FROM (SELECT DISTINCT ON (unit_id, year, month) * FROM ledger_months)
"""

CLASSIFY_MONTHS_SQL = f"""
SELECT unit_id, year, month, monthname(make_date(2000, month, 1)) AS month_name, profit_after_tax, baseline,
       CASE WHEN profit_after_tax IS NOT NULL THEN profit_after_tax > baseline END AS good,
       CASE WHEN profit_after_tax IS NOT NULL THEN profit_after_tax < baseline END AS bad
FROM (SELECT *, avg(profit_after_tax) OVER (PARTITION BY unit_id, year) AS baseline FROM ({PROFIT_STATEMENT_SQL}))
"""

BEST_WORST_MONTH_SQL = f"""
SELECT unit_id, year, arg_max(month, (profit_after_tax, -month)) AS best_month, max(profit_after_tax) AS best_profit,
       arg_min(month, (profit_after_tax, month)) AS worst_month, min(profit_after_tax) AS worst_profit
FROM ({PROFIT_STATEMENT_SQL}) WHERE profit_after_tax IS NOT NULL GROUP BY unit_id, year
"""

LEDGER_MONTH_OVER_MONTH_SQL = f"""
SELECT unit_id, year, month, revenue, prev AS prev_revenue, revenue - prev AS change, (revenue - prev) / nullif(prev, 0) AS pct_change
FROM (SELECT *, lag(revenue) OVER (PARTITION BY unit_id ORDER BY year, month) AS prev FROM ({PROFIT_STATEMENT_SQL}))
"""

LEDGER_ROLLING_REVENUE_SQL = f"""
SELECT unit_id, year, month,
       avg(revenue) OVER (PARTITION BY unit_id ORDER BY year * 12 + month - 1 RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_avg,
       sum(revenue) OVER (PARTITION BY unit_id, year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       max(revenue) OVER (PARTITION BY unit_id, year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
FROM ({PROFIT_STATEMENT_SQL})
"""

LEDGER_FILL_FORWARD_SQL = f"""
SELECT unit_id, year, month,
       last_value(revenue IGNORE NULLS) OVER (PARTITION BY unit_id ORDER BY year, month
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS revenue_filled,
       revenue IS NULL AS filled
FROM ({PROFIT_STATEMENT_SQL})
"""

LEDGER_SUBTOTALS_SQL = f"""
SELECT unit_id, year, CAST(grouping(unit_id) + grouping(year) AS INTEGER) AS level, sum(revenue) AS revenue,
       sum(profit) AS profit
FROM ({PROFIT_STATEMENT_SQL}) GROUP BY ROLLUP (unit_id, year)
"""

LEDGER_PROFILE_SQL = """
SELECT 'revenue' AS "column", count(*) AS rows, count(*) - count(revenue) AS missing, min(revenue) AS min,
       quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.5) AS median, avg(revenue) AS mean,
       quantile_cont(revenue, 0.75) AS q3, max(revenue) AS max, stddev_samp(revenue) AS sd FROM ledger_months
UNION ALL
SELECT 'expenses', count(*), count(*) - count(expenses), min(expenses), quantile_cont(expenses, 0.25),
       quantile_cont(expenses, 0.5), avg(expenses), quantile_cont(expenses, 0.75), max(expenses),
       stddev_samp(expenses) FROM ledger_months
"""

LEDGER_REPORT_SQL = CLASSIFY_MONTHS_SQL
