"""Distribution statistics: exact quantiles, box plots, histograms, densities, smoothers.

Everything is computed from (value, frequency) pairs: one read of the rows
pre-aggregates them to one row per distinct value and group, which Spark combines
map-side.  The pairs are sorted over all tasks, each of which adds up its own part
and starts from the sums of those before it, so a hot group spreads over many
tasks.  Quantiles interpolate linearly between order statistics at position
(n - 1) p, the usual "type 7" definition.

Kernel densities and kernel smoothers evaluate on a bounded grid.  Instead of
pairing every value with every grid point, each distinct value is expanded only
to the grid points its kernel reaches (a bounded range join), then summed per
grid point.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from strata.operators.scalars import with_scalars
from strata.session import checkpoint_root


def _cols(cols):
    return [cols] if isinstance(cols, str) else list(cols or [])


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (a NULL group is a group)."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    r = right.select([F.col(k).alias(f"__r_{k}") for k in keys]
                     + [c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def value_counts(df: DataFrame, by: list[str] | str, value: str) -> DataFrame:
    """One row per (group, distinct non-null value) with its frequency ``__freq``."""
    by = _cols(by)
    return (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("__freq")))


def ranked_values(counts: DataFrame, by: list[str], value: str) -> DataFrame:
    """``value_counts`` with ``__upto``, the group's rows at or below each value, and ``n``, all its rows."""
    checkpoint_root(counts.sparkSession)
    counts = counts.repartitionByRange(*by, value).withColumn("__part", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*by)
    before = F.sum("__rows").over(group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (counts.groupBy(*by, "__part").agg(F.sum("__freq").alias("__rows"))
             .select(*by, "__part", F.coalesce(before, F.lit(0)).alias("__before"), F.sum("__rows").over(group).alias("n")))
    in_part = F.sum("__freq").over(Window.partitionBy(*by, "__part").orderBy(value))
    return null_safe_join(counts, parts, [*by, "__part"]).select(*by, value, "__freq", "n", (F.col("__before") + in_part).alias("__upto"))


def quantiles_of(ranked: DataFrame, by: list[str], value: str, probs: list[float], names: list[str]) -> DataFrame:
    """Interpolated quantiles per group of ``ranked_values``, plus ``n``."""
    def quantile(p: float) -> Column:
        position = (F.col("n") - 1) * F.lit(float(p))
        low, high = (F.min(F.when(F.col("__upto") > edge, F.col(value))) for edge in (F.floor(position), F.ceil(position)))
        return low + (position - F.floor(position)) * (high - low)

    return ranked.groupBy(*by, "n").agg(*[quantile(p).alias(name) for p, name in zip(probs, names, strict=True)]).select(*by, "n", *names)


def exact_quantiles(df: DataFrame, by: list[str] | str, value: str, probs: list[float], names: list[str]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group, plus ``n``, without holding a group in one task."""
    by = _cols(by)
    return quantiles_of(ranked_values(value_counts(df, by, value), by, value), by, value, probs, names)


def moments_of(counts: DataFrame, by: list[str], value: str) -> DataFrame:
    """``n, __mean, __sd, __min, __max`` per group of ``value_counts``: the mean first, then squared deviations from it."""
    v, f = F.col(value), F.col("__freq")
    first = counts.groupBy(*by).agg(F.sum(f).alias("n"), (F.sum(f * v) / F.sum(f)).alias("__mean"), F.min(v).alias("__min"), F.max(v).alias("__max"))
    spread = (null_safe_join(counts.select(*by, value, "__freq"), first.select(*by, "__mean"), by).groupBy(*by)
              .agg(F.sum(f * F.pow(v - F.col("__mean"), 2)).alias("__ss")))
    return null_safe_join(first, spread, by).select(
        *by, "n", "__mean", F.when(F.col("n") > 1, F.sqrt(F.col("__ss") / (F.col("n") - 1))).alias("__sd"), "__min", "__max")


def boxplot_stats(df: DataFrame, by: list[str] | str, value: str) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier counts per group."""
    by = _cols(by)
    ranked = ranked_values(value_counts(df, by, value), by, value)
    stats = quantiles_of(ranked, by, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    v, inside = F.col(value), F.col(value).between(F.col("q1") - reach, F.col("q3") + reach)
    return (null_safe_join(ranked.select(*by, value, "__freq"), stats, by).groupBy(*by, "n", "q1", "median", "q3")
            .agg(F.min(F.when(inside, v)).alias("lower_whisker"), F.max(F.when(inside, v)).alias("upper_whisker"),
                 F.sum(F.when(~inside, F.col("__freq")).otherwise(0)).cast("bigint").alias("outliers")))


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Min, quartiles, mean, max, sample sd and missing count of each numeric column, from one read of the table."""
    spark = df.sparkSession
    checkpoint_root(spark)
    cells = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], columns, "column", "value")
    cells = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("__freq")).checkpoint()
    rows = cells.groupBy("column").agg(F.sum("__freq").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("__freq"))).alias("missing"))
    known = ranked_values(cells.where("value IS NOT NULL"), ["column"], "value")
    quartiles = quantiles_of(known, ["column"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"]).drop("n")
    out = spark.createDataFrame([(c,) for c in columns], "column string")
    for part in (rows, moments_of(known, ["column"], "value"), quartiles):
        out = out.join(part, "column", "left")
    count = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "missing")]
    return out.select("column", *count, F.col("__min").alias("min"), "q1", "median", F.col("__mean").alias("mean"), "q3",
                      F.col("__max").alias("max"), F.col("__sd").alias("sd"))


def histogram_stacked(df: DataFrame, value: str, width: float, stack_by: str) -> DataFrame:
    """Fixed-width histogram, bins centred on multiples of ``width``, closed on the right.

    The bin index is ``ceil(x / width - 0.5)``; the smallest value overall goes
    in the bin whose lower edge it touches (lowest edge included).  ``stack_top``
    is the running count over ``stack_by`` values in ascending order (NULL last)
    within each bin.
    """
    data = df.where(F.col(value).isNotNull())
    lowest = data.agg(F.min(value).alias("__min"))
    k = F.ceil(F.col(value) / F.lit(width) - F.lit(0.5))
    # A value exactly on a lower edge belongs to the bin below (closed on the right),
    # except the overall minimum, which is pulled into the bin whose lower edge it is.
    on_edge = (F.col(value) / F.lit(width) - F.lit(0.5)) == F.floor(F.col(value) / F.lit(width) - F.lit(0.5))
    k = F.when((F.col(value) == F.col("__min")) & on_edge, k + 1).otherwise(k)
    # The minimum is a single scalar row.
    binned = with_scalars(data, lowest).select(stack_by, (k * F.lit(float(width))).cast("double").alias("bin_center"))
    counts = binned.groupBy(stack_by, "bin_center").agg(F.count(F.lit(1)).alias("count"))
    w = (Window.partitionBy("bin_center").orderBy(F.col(stack_by).asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select(stack_by, "bin_center", F.col("count").cast("bigint"),
                         F.sum("count").over(w).cast("bigint").alias("stack_top"))


def silverman_bandwidth(n: Column, sd: Column, iqr: Column) -> Column:
    """0.9 * min(sd, IQR / 1.34) * n^(-1/5); falls back to sd when the IQR is zero."""
    lo = F.least(sd, iqr / F.lit(1.34))
    lo = F.when(lo > 0, lo).otherwise(sd)
    return F.lit(0.9) * lo * F.pow(n.cast("double"), F.lit(-0.2))


def kernel_density(df: DataFrame, by: str, value: str, points: int = 512,
                   cut: float = 3.0, reach: float = 8.0) -> DataFrame:
    """Gaussian kernel density per group on one shared grid of ``points`` points.

    Groups with fewer than two rows or no spread are left out.  The grid runs
    from min - cut*h_max to max + cut*h_max.  Each distinct value contributes to
    the grid points within ``reach`` bandwidths (the Gaussian beyond 8 sd is
    below 1e-14 of its peak), so work is bounded per value.
    """
    v = F.col(value)
    vc = ranked_values(value_counts(df, [by], value), [by], value)
    quart = quantiles_of(vc, [by], value, [0.25, 0.75], ["__q1", "__q3"]).drop("n")
    vc = vc.select(by, value, "__freq")
    moments = moments_of(vc, [by], value)
    stats = null_safe_join(moments, quart, [by])
    stats = stats.where((F.col("n") >= 2) & (F.col("__sd") > 0))
    stats = stats.withColumn("h", silverman_bandwidth(F.col("n"), F.col("__sd"),
                                                       F.col("__q3") - F.col("__q1")))
    grid = stats.agg(F.min("__min").alias("g_min"), F.max("__max").alias("g_max"), F.max("h").alias("h_max"))
    grid = grid.select((F.col("g_min") - cut * F.col("h_max")).alias("lo"),
                       ((F.col("g_max") - F.col("g_min") + 2 * cut * F.col("h_max")) / (points - 1)).alias("step"))
    # ``grid`` is one scalar row; ``stats`` has one row per group.
    st = with_scalars(stats.select(by, "n", "h"), grid)
    contrib = null_safe_join(vc, st, [by])
    first = F.greatest(F.lit(1), (F.ceil((v - reach * F.col("h") - F.col("lo")) / F.col("step")) + 1).cast("int"))
    last = F.least(F.lit(points), (F.floor((v + reach * F.col("h") - F.col("lo")) / F.col("step")) + 1).cast("int"))
    exploded = contrib.where(first <= last).select(
        by, value, "__freq", "n", "h", "lo", "step",
        F.explode(F.sequence(first, last)).alias("point"))
    x = F.col("lo") + (F.col("point") - 1) * F.col("step")
    z = (x - v) / F.col("h")
    dens = (exploded.groupBy(by, "point").agg(
        (F.sum(F.col("__freq") * F.exp(-0.5 * z * z)) /
         F.first(F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density")))
    full = st.select(by, "lo", "step", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    out = null_safe_join(full, dens, [by, "point"], "left")
    return out.select(by, F.col("point").cast("int"),
                      (F.col("lo") + (F.col("point") - 1) * F.col("step")).alias(value),
                      F.coalesce(F.col("density"), F.lit(0.0)).alias("density"))


def local_linear_smooth(df: DataFrame, by: str, x: str, y: str, points: int = 80,
                        span: float = 0.25) -> DataFrame:
    """Tricube-weighted local linear fit of ``y`` on ``x`` per group, on a grid.

    The bandwidth is ``span`` times the group's x-range.  Rows are first summed
    per distinct x; each of these only reaches grid points within one bandwidth, so it is
    expanded to a bounded run of points; the fit at each point comes from five weighted sums.
    """
    data = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(by, x).agg(F.count(F.lit(1)).alias("__n"), F.sum(y).alias("__y")))
    rng = data.groupBy(by).agg(F.min(x).alias("__lo"), F.max(x).alias("__hi"))
    rng = rng.where(F.col("__hi") > F.col("__lo"))
    rng = rng.withColumn("__step", (F.col("__hi") - F.col("__lo")) / (points - 1)) \
             .withColumn("__bw", F.lit(span) * (F.col("__hi") - F.col("__lo")))
    j = null_safe_join(data, rng, [by])
    xv = F.col(x)
    first = F.greatest(F.lit(1), (F.ceil((xv - F.col("__bw") - F.col("__lo")) / F.col("__step")) + 1).cast("int"))
    last = F.least(F.lit(points), (F.floor((xv + F.col("__bw") - F.col("__lo")) / F.col("__step")) + 1).cast("int"))
    e = j.where(first <= last).select(by, x, "__n", "__y", "__lo", "__step", "__bw",
                                      F.explode(F.sequence(first, last)).alias("point"))
    gx = F.col("__lo") + (F.col("point") - 1) * F.col("__step")
    u, n = xv - gx, F.col("__n")
    r = F.abs(u) / F.col("__bw")
    w = F.when(r < 1, F.pow(1 - F.pow(r, 3), 3)).otherwise(0.0)
    sums = e.groupBy(by, "point").agg(
        F.sum(w * n).alias("s0"), F.sum(w * u * n).alias("s1"), F.sum(w * u * u * n).alias("s2"),
        F.sum(w * F.col("__y")).alias("t0"), F.sum(w * u * F.col("__y")).alias("t1"),
        F.sum(F.when(w > 0, n).otherwise(0)).alias("support"), F.first("__lo").alias("__lo"), F.first("__step").alias("__step"))
    det = F.col("s0") * F.col("s2") - F.col("s1") * F.col("s1")
    local_linear = (F.col("s2") * F.col("t0") - F.col("s1") * F.col("t1")) / det
    local_mean = F.col("t0") / F.col("s0")
    fit = F.when(F.abs(det) > F.lit(1e-12) * F.col("s0") * F.col("s2"), local_linear) \
           .when(F.col("s0") > 0, local_mean)
    return sums.select(by, F.col("point").cast("int"),
                       (F.col("__lo") + (F.col("point") - 1) * F.col("__step")).alias(x),
                       fit.alias(f"smoothed_{y}"), F.col("support").cast("bigint"))


def distribution_distance(df: DataFrame, by: str, value: str, second: str) -> DataFrame:
    """Per group, how far the distributions of ``value`` in two samples are apart: the greatest difference of their shares at or below any number.

    ``second`` tells which sample a row belongs to.  Returns ``by, first_rows, second_rows, statistic``, null where a sample has no value; NULL values don't
    count.  Rows are counted per different value.  These are sorted over all tasks, each of which adds up its own part and starts from the sums of those before it.
    """
    checkpoint_root(df.sparkSession)
    sides = [F.count_if(~F.col(second)).alias("a"), F.count_if(F.col(second)).alias("b")]
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(by).alias("g"), F.col(value).alias("v")).agg(*sides)
    counts = counts.repartitionByRange("g", "v").withColumn("part", F.spark_partition_id()).checkpoint()
    by_group, in_part = Window.partitionBy("g"), Window.partitionBy("g", "part").orderBy("v")
    before = by_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("g", "part").agg(F.sum("a").alias("pa"), F.sum("b").alias("pb")).select(
        "g", "part", *[F.coalesce(F.sum(f"p{c}").over(before), F.lit(0)).alias(f"before_{c}") for c in "ab"],
        *[F.sum(f"p{c}").over(by_group).alias(f"all_{c}") for c in "ab"])
    share = [F.try_divide(F.col(f"before_{c}") + F.sum(c).over(in_part), F.col(f"all_{c}")) for c in "ab"]
    found = (counts.join(parts, ["g", "part"]).select("g", "all_a", "all_b", F.abs(share[0] - share[1]).alias("gap"))
             .groupBy("g").agg(F.first("all_a").alias("all_a"), F.first("all_b").alias("all_b"), F.max("gap").alias("gap")))
    return (df.select(F.col(by).alias("g")).distinct().join(found, "g", "left")
            .select(F.col("g").alias(by), *[F.coalesce(f"all_{c}", F.lit(0)).cast("long").alias(n) for c, n in (("a", "first_rows"), ("b", "second_rows"))],
                    F.col("gap").alias("statistic")))
