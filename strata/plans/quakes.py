"""Earthquake catalogue jobs.

The history feed arrives as text with junk values, revised rows and repeats.
``clean_quakes`` is the single parsing step every quake report builds on; the
``quake_etl`` job publishes the cleaned detail table and the yearly statistics.
The other functions answer the catalogue's statistical questions (classes,
extremes, distributions, moments) and manage the detail table as a merged,
partitioned, multi-format dataset.
"""

from __future__ import annotations

import os
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parsing import parse_ddmmyyyy, parse_decimal, parse_iso_date, strip_space
from strata.operators import distributions as dist
from strata.operators.intervals import join_intervals
from strata.operators.ranking import rank_by_value
from strata.plans.common import default_store, scratch
from strata.sources.collections import (CSV_NULL_MARKER, read_collection, write_collection,
                                       write_partitioned)
from strata.sources.tables import feed_files, feed_fingerprint, read_table, read_text_table
from strata.streaming.runtime import path_exists
from strata.operators.scalars import with_scalars

CLEAN_COLUMNS = ["date", "latitude", "longitude", "type", "depth", "magnitude",
                 "magnitude_type", "id", "year"]

EARTH_KM = 6371.0

# Where a version of the merged table names the files it was made of; Spark skips the folder when it reads the version.
SOURCES = "_sources/files"

# Magnitude classes as half-open ranges [low, high); the last is open-ended.
MAGNITUDE_CLASSES = [("moderate", 5.0, 6.0), ("strong", 6.0, 7.0), ("major", 7.0, 8.0),
                     ("great", 8.0, None)]


# ---------------------------------------------------------------- cleaning

def clean_quakes(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop the unused feed columns, add the event year and parse the four measures.

    Every input row is kept (repeats, revisions and rows with NULLs); values
    that are not clean decimals become NULL and dates that are not strict
    ``dd/MM/yyyy`` calendar dates give a NULL year.
    """
    return raw.select(
        F.col("date"),
        parse_decimal("latitude").alias("latitude"),
        parse_decimal("longitude").alias("longitude"),
        F.col("type"),
        parse_decimal("depth").alias("depth"),
        parse_decimal("magnitude").alias("magnitude"),
        F.col("magnitude_type"),
        F.col("id"),
        F.year(parse_ddmmyyyy("date")).cast("int").alias("year"),
        *keep,
    )


def quake_yearly_stats(quakes: DataFrame) -> DataFrame:
    """Rows, mean and maximum magnitude per non-null year, in one aggregate."""
    return (quakes.where(F.col("year").isNotNull())
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("counts"),
                 F.avg("magnitude").alias("avg_magnitude"),
                 F.max("magnitude").alias("max_magnitude"))
            .select(F.col("year").cast("int"), F.col("counts").cast("bigint"),
                    "avg_magnitude", "max_magnitude"))


def read_quake_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history feed with every column as text."""
    return read_text_table(spark, data_dir, "quake_feed")


def load_clean_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_quakes(read_quake_feed(spark, data_dir))


def run_quake_etl(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Whole batch job: read the raw feed, publish the detail and the yearly tables.

    Both tables replace earlier versions, so a rerun on the same input leaves
    the same two tables.  The yearly table is read back from the store.
    """
    store = store or default_store(spark, data_dir)
    detail = load_clean_quakes(spark, data_dir)
    write_collection(detail, store, "quake_detail")
    published = read_collection(spark, store, "quake_detail")
    write_collection(quake_yearly_stats(published), store, "quake_yearly_stats")
    return read_collection(spark, store, "quake_yearly_stats")


# ---------------------------------------------------------------- reports

def magnitude_class(m: Column) -> Column:
    """The class whose half-open range holds ``m`` (NULL below every range), as one CASE expression."""
    expr = None
    for name, low, high in MAGNITUDE_CLASSES:
        cond = (m >= low) & (m < high) if high is not None else (m >= low)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def quake_magnitude_classes(quakes: DataFrame) -> DataFrame:
    """Quakes and largest magnitude per (year, magnitude class).

    The class ranges become one CASE expression, so matching stays inside the
    scan's generated code; magnitudes below every range match nothing.
    """
    m = F.col("magnitude")
    data = (quakes.where(m.isNotNull() & F.col("year").isNotNull())
            .select("year", "magnitude", magnitude_class(m).alias("class"))
            .where(F.col("class").isNotNull()))
    return (data.groupBy("year", "class")
            .agg(F.count(F.lit(1)).alias("quakes"), F.max("magnitude").alias("max_magnitude"))
            .select(F.col("year").cast("int"), "class", F.col("quakes").cast("bigint"), "max_magnitude"))


def strongest_quakes(quakes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` strongest rows by magnitude, then id, then date (a top-k report)."""
    order = [F.col("magnitude").desc(), F.col("id").asc_nulls_last(), F.col("date").asc_nulls_last()]
    top = (quakes.where(F.col("magnitude").isNotNull())
           .select("id", "date", "magnitude", "latitude", "longitude")
           .orderBy(*order).limit(k))
    # The window runs over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "id", "date", "magnitude", "latitude", "longitude")


def quake_magnitude_profile(raw: DataFrame, rsd: float = 0.01, accuracy: int = 100000) -> DataFrame:
    """Quick profile at scale: exact rows, approximate distinct ids and magnitude quantiles.

    HyperLogLog++ at ``rsd`` and Greenwald-Khanna sketches merge map-side, so
    one pass with a tiny shuffle profiles any volume.
    """
    m = parse_decimal("magnitude")
    q = F.percentile_approx(m, F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (raw.agg(F.count(F.lit(1)).alias("rows"),
                    F.approx_count_distinct("id", rsd).alias("distinct_ids"),
                    q.alias("__q"))
            .select(F.col("rows").cast("bigint"), F.col("distinct_ids").cast("bigint"),
                    F.col("__q")[0].alias("p50_magnitude"), F.col("__q")[1].alias("p90_magnitude")))


def quake_moments(quakes: DataFrame) -> DataFrame:
    """Spread, shape and depth covariance of magnitude per magnitude type, in one aggregate."""
    m, d = F.col("magnitude"), F.col("depth")
    return (quakes.where(m.isNotNull() & d.isNotNull())
            .groupBy("magnitude_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(m).alias("mean"),
                 F.stddev_samp(m).alias("sd_samp"), F.var_pop(m).alias("var_pop"),
                 F.skewness(m).alias("skewness"), F.kurtosis(m).alias("kurtosis"),
                 F.covar_samp(d, m).alias("covar_samp")))


def magnitude_boxplot(quakes: DataFrame) -> DataFrame:
    """Box-plot statistics of magnitude per magnitude type."""
    return dist.boxplot_stats(quakes.select("magnitude_type", "magnitude"), ["magnitude_type"], "magnitude")


def depth_density(quakes: DataFrame, points: int = 512) -> DataFrame:
    """Gaussian kernel density of depth per event type on one shared grid."""
    return dist.kernel_density(quakes.select("type", "depth"), "type", "depth", points=points)


def depth_magnitude_relation(quakes: DataFrame, depth_bin: float = 50.0,
                             magnitude_bin: float = 0.5) -> DataFrame:
    """Correlation, least-squares slope and occupied 2-D bins per magnitude type."""
    m, d = F.col("magnitude"), F.col("depth")
    data = quakes.where(m.isNotNull() & d.isNotNull()).select(
        "magnitude_type", "depth", "magnitude",
        F.floor(d / depth_bin).alias("__bx"), F.floor(m / magnitude_bin).alias("__by"))
    agg = data.groupBy("magnitude_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.corr(d, m).alias("__corr"), F.regr_slope(m, d).alias("__slope"),
        F.var_pop(d).alias("__vd"), F.var_pop(m).alias("__vm"),
        F.count_distinct("__bx", "__by").cast("bigint").alias("cells"))
    ok = (F.col("n") >= 2) & (F.col("__vd") > 0) & (F.col("__vm") > 0)
    return agg.select("magnitude_type", "n", F.when(ok, F.col("__corr")).alias("corr"),
                      F.when(ok, F.col("__slope")).alias("slope"), "cells")


def smooth_magnitude_trend(quakes: DataFrame, points: int = 80, span: float = 0.25) -> DataFrame:
    """Smoothed conditional mean of magnitude against depth per magnitude type.

    A tricube local linear fit evaluated on ``points`` depths per type.
    """
    return dist.local_linear_smooth(quakes.select("magnitude_type", "depth", "magnitude"),
                                    "magnitude_type", "depth", "magnitude", points=points, span=span)


def stratified_quake_sample(quakes: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each row kept with probability ``fraction`` (so per type too) by a seeded hash of its values.

    The choice doesn't depend on files, partitions or the cluster; copies of a row are numbered
    and chosen independently of each other.
    """
    columns = [F.col(c) for c in quakes.columns]
    copies = quakes.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    numbered = copies.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), "__copy", *columns), F.lit(1_000_000_000))
    return numbered.where(draw < F.lit(fraction * 1_000_000_000)).select(*columns)


def fingerprint(columns: list[str]) -> list[Column]:
    """Two 64-bit numbers, ``f0`` and ``f1``, that tell rows apart, nulls included."""
    row = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return [F.xxhash64(F.lit(seed), row).alias(f"f{seed}") for seed in range(2)]


def quake_feed_validation(raw: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Rule violation counts on the raw feed; offending rows go to a quarantine table.

    All counts come from one aggregate, plus one distinct count for repeats, by
    fingerprints of 128 bits, so whole rows are neither kept nor moved.
    """
    lat, lon = parse_decimal("latitude"), parse_decimal("longitude")
    bad = {
        "bad_date": parse_ddmmyyyy("date").isNull(),
        "bad_magnitude": parse_decimal("magnitude").isNull(),
        "bad_position": (lat.isNull() | lon.isNull() | (lat < -90) | (lat > 90)
                         | (lon < -180) | (lon > 180)),
        "bad_depth": parse_decimal("depth").isNull(),
    }
    flagged = raw.select("*", *[c.alias(f"__{k}") for k, c in bad.items()])
    if quarantine_path is not None:
        any_bad = None
        for k in bad:
            any_bad = F.col(f"__{k}") if any_bad is None else any_bad | F.col(f"__{k}")
        (flagged.where(any_bad)
         .select(*raw.columns, F.array_compact(F.array(*[F.when(F.col(f"__{k}"), F.lit(k)) for k in bad]))
                 .alias("broken_rules"))
         .write.mode("overwrite").parquet(quarantine_path))
    counts = flagged.agg(F.count(F.lit(1)).alias("__rows"),
                         *[F.count_if(F.col(f"__{k}")).alias(k) for k in bad])
    distinct_rows = raw.select(*fingerprint(raw.columns)).distinct().agg(F.count(F.lit(1)).alias("__distinct"))
    # Both sides are single-row aggregates.
    both = with_scalars(counts, distinct_rows)
    stacked = both.select(F.explode(F.array(
        *[F.struct(F.lit(k).alias("rule"), F.col(k).cast("bigint").alias("violations")) for k in bad],
        F.struct(F.lit("repeated_row").alias("rule"),
                 (F.col("__rows") - F.col("__distinct")).cast("bigint").alias("violations")))).alias("r"))
    return stacked.select("r.rule", "r.violations")


def quake_network_shares(raw: DataFrame) -> DataFrame:
    """Rows per reporting network (``source``) with their percent of the whole feed and rank.

    One grouped count (combined map-side, so a network carrying a large part
    of the feed costs one row per task) and a single-row total.
    """
    counts = raw.groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = raw.agg(F.count(F.lit(1)).alias("__total"))
    shares = with_scalars(counts, total).select(
        "source", "rows", F.bround(F.lit(100.0) * F.col("rows") / F.col("__total"), 2).alias("share"))
    return rank_by_value(shares, "rows").select("source", "rows", "share", "rank")


def quake_hour_profile(raw: DataFrame) -> DataFrame:
    """Events per type, weekday (1 is Monday) and hour, with their share of the type: blasts keep working hours."""
    hour = F.when(F.col("time").rlike(r"^([01][0-9]|2[0-3])(:[0-5][0-9]){2}\z"), F.substring("time", 1, 2).try_cast("int"))
    counts = (raw.groupBy("type", (F.weekday(parse_ddmmyyyy("date")) + 1).alias("weekday"), hour.alias("hour"))
              .agg(F.count(F.lit(1)).alias("events")))
    # At most 8 x 25 rows per type are left for the window.
    return counts.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("type")))


# ---------------------------------------------------------------- recent feed

def align_recent_quakes(recent: DataFrame) -> DataFrame:
    """The later feed under the history feed's names and numeric types."""
    return recent.select(F.col("time").alias("date"),
                         parse_decimal("latitude").alias("latitude"),
                         parse_decimal("longitude").alias("longitude"),
                         parse_decimal("mag").alias("magnitude"),
                         parse_decimal("depth").alias("depth"))


# Place text such as "12km NNE of Town, Region".
PLACE_PATTERN = r"(?s)^([0-9]+)km ([NESW]{1,3}) of ([^,]*), (.*)$"


def recent_place_parse(recent: DataFrame) -> DataFrame:
    """Split the place text into distance, compass direction, locality and region."""
    p = F.col("place")
    matched = F.coalesce(p.rlike(PLACE_PATTERN), F.lit(False))

    def part(i):
        return F.when(matched, F.regexp_extract(p, PLACE_PATTERN, i))
    return recent.select("id", part(1).try_cast("int").alias("distance_km"),
                         part(2).alias("direction"), part(3).alias("locality"),
                         part(4).alias("region"), matched.alias("matched"))


# ---------------------------------------------------------------- detail table management

def quake_change_log(raw: DataFrame) -> DataFrame:
    """The feed as a change log: cleaned rows with their position in stored order.

    The position comes from the file and the row index within the file, read from the
    Parquet scan's metadata, so it does not depend on how the scan is split.  Files are
    numbered by path, so a row carries one number and not the whole path.
    """
    with_pos = raw.select("*", F.col("_metadata.file_path").alias("__file"),
                          F.col("_metadata.row_index").alias("__row"))
    # One row per file.
    files = (raw.select(F.col("_metadata.file_path").alias("__file")).distinct()
             .select("__file", F.row_number().over(Window.orderBy("__file")).cast("bigint").alias("__number")))
    return (clean_quakes(with_pos, keep=("__file", "__row")).join(F.broadcast(files), "__file")
            .select(*CLEAN_COLUMNS, (F.shiftleft("__number", 40) + F.col("__row")).alias("__seq")))


def merge_changes(spark: SparkSession, table_path: str, changes: DataFrame, batch: str | int, key: str = "id",
                  files: DataFrame | None = None) -> DataFrame:
    """Apply a change log to a persistent table keyed by ``key`` (last change wins).

    The table is kept as numbered versions under ``table_path``, each named
    after the batch that made it.  A batch that is already in the table changes
    nothing.  Otherwise the latest row per key of the latest version and the
    changes becomes the next version.  A merge interrupted before its version is
    complete leaves the previous version in force and can be repeated.

    ``files`` are those that the changes come from.  If a file that the latest version was made of is no longer among them, the log was
    replaced, and the table starts anew.
    """
    versions = complete_versions(spark, table_path)
    number = int(versions[-1].split("-", 2)[1]) + 1 if versions else 0
    if files is not None and versions:
        made_of = os.path.join(table_path, versions[-1], SOURCES)
        if not path_exists(spark, made_of) or not spark.read.parquet(made_of).join(files, "file", "left_anti").isEmpty():
            versions = []
    if any(v.split("-", 2)[2] == str(batch) for v in versions):
        return spark.read.parquet(os.path.join(table_path, versions[-1]))
    changes = changes.where(F.col(key).isNotNull())
    cols = [c for c in changes.columns if c not in (key, "__seq")]
    rows = changes.select(key, "__seq", F.struct(*cols).alias("__v"))
    if versions:  # rows of the table come before all changes
        earlier = spark.read.parquet(os.path.join(table_path, versions[-1]))
        rows = rows.unionByName(earlier.select(key, F.lit(None).cast(changes.schema["__seq"].dataType).alias("__seq"), F.struct(*cols).alias("__v")))
    # Rows are dealt first: the largest struct is found by sorting, and a part of the dealt rows takes less memory to sort than a whole part of a file.
    merged = (rows.repartition(key).groupBy(key).agg(F.max(F.struct("__seq", "__v")).alias("__last"))
              .select(key, *[F.col(f"__last.__v.{c}").alias(c) for c in cols]))
    target = os.path.join(table_path, f"version-{number:08d}-{batch}")
    merged.write.mode("overwrite").parquet(target)
    if files is not None:
        files.write.parquet(os.path.join(target, SOURCES))
    return spark.read.parquet(target)


def complete_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Names of the complete versions of a merged table, oldest first."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())
    return [n for n in names if n.startswith("version-")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(table_path, n, "_SUCCESS")))]


def quake_upsert_by_id(spark: SparkSession, raw: DataFrame, table_path: str, batch: str | int) -> DataFrame:
    """Merge the feed (a change log) into the detail table holding each id's current version."""
    merged = merge_changes(spark, table_path, quake_change_log(raw), batch, key="id", files=feed_files(raw))
    return merged.select("id", "date", "latitude", "longitude", "type", "depth", "magnitude",
                         "magnitude_type", "year")


def quake_revision_diff(quakes: DataFrame, merged: DataFrame) -> DataFrame:
    """Distinct feed rows (with an id) that equal no row of the merged table: superseded versions.

    ``subtract`` compares whole rows with NULL equal to NULL.
    """
    return (quakes.where(F.col("id").isNotNull()).select(*CLEAN_COLUMNS).distinct()
            .subtract(merged.select(*CLEAN_COLUMNS)))


def quake_partitioned_write(quakes: DataFrame, path: str) -> DataFrame:
    """Publish the detail partitioned by year (NULL year in its own partition) and read it back.

    Overwrites replace only the years present in the input.
    """
    write_partitioned(quakes.select(*CLEAN_COLUMNS), path, ["year"])
    schema = quakes.select(*CLEAN_COLUMNS).schema
    return quakes.sparkSession.read.schema(schema).parquet(path).select(*CLEAN_COLUMNS)


def quake_format_conversion(quakes: DataFrame, folder: str) -> DataFrame:
    """Copy the detail through Parquet, ORC, JSON lines and CSV; fail if any copy differs.

    Each copy is read back with the written schema and compared with the
    source as a multiset.  CSV keeps NULL and empty
    text apart by writing NULL unquoted-empty and empty text as ``""``.
    """
    spark = quakes.sparkSession
    data = quakes.select(*CLEAN_COLUMNS)
    schema = data.schema
    src_path = os.path.join(folder, "source")
    data.write.mode("overwrite").parquet(src_path)
    source = spark.read.parquet(src_path)
    copies = {}
    for fmt in ("parquet", "orc", "json", "csv"):
        path = os.path.join(folder, fmt)
        writer = source.write.mode("overwrite")
        reader = spark.read.schema(schema)
        if fmt == "csv":
            keep_space = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
            writer = (writer.option("header", True).option("emptyValue", '""').option("escape", '"')
                      .options(**keep_space))
            reader = (reader.option("header", True).option("escape", '"').options(**keep_space)
                      .option("nullValue", CSV_NULL_MARKER))
        if fmt == "json":
            writer = writer.option("ignoreNullFields", False)
        writer.format(fmt).save(path)
        copies[fmt] = reader.format(fmt).load(path).select(*CLEAN_COLUMNS)
    check_same_rows(source, copies)
    return copies["json"]


def check_same_rows(source: DataFrame, copies: dict[str, DataFrame]) -> None:
    """Raise unless every copy holds exactly the source's rows as a multiset.

    Each is reduced to its number of rows and the sums of their fingerprints (128
    bits), so no rows are moved.  Any lost, added or changed row changes them.
    """
    def totals(df: DataFrame) -> tuple:
        marks = df.select(*source.columns).select(*fingerprint(source.columns))
        return tuple(marks.agg(F.count(F.lit(1)), *[F.sum(F.col(c).cast("decimal(20,0)")) for c in marks.columns]).first())

    wanted = totals(source)
    wrong = [name for name, copy in copies.items() if totals(copy) != wanted]
    if wrong:
        raise ValueError(f"copies differ from the source: {', '.join(wrong)}")


def quake_catalogue(merged: DataFrame, recent: DataFrame) -> DataFrame:
    """One row per quake of either feed under common names; a quake in both keeps its row of the later feed."""
    def label(c: str) -> Column:
        return F.lower(strip_space(c))

    history = merged.select("id", F.lit("history").alias("feed"), parse_ddmmyyyy("date").alias("event_date"),
                            label("type").alias("type"), "latitude", "longitude", "depth", "magnitude",
                            label("magnitude_type").alias("magnitude_type"))
    stamp = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?Z\z"
    later = recent.repartition("id").dropDuplicates(["id"]).select(
        "id", F.lit("recent").alias("feed"),
        F.when(F.col("time").rlike(stamp), parse_iso_date(F.substring("time", 1, 10))).alias("event_date"),
        label("type").alias("type"), *[parse_decimal(c).alias(c) for c in ("latitude", "longitude", "depth")],
        parse_decimal("mag").alias("magnitude"), label("mag_type").alias("magnitude_type"))
    return history.join(later.select("id"), "id", "left_anti").unionByName(later)


def quake_feed_drift(history: DataFrame, recent: DataFrame) -> DataFrame:
    """How far the later feed's measures differ in distribution from the history, from 0 to 1.

    ``history`` comes from ``clean_quakes``, ``recent`` from ``align_recent_quakes``.
    """
    measures = ["latitude", "longitude", "depth", "magnitude"]
    feeds = [df.unpivot([], measures, "measure", "value").withColumn("recent", F.lit(later)) for df, later in ((history, False), (recent, True))]
    none = history.sparkSession.createDataFrame([(m, None, False) for m in measures], feeds[0].schema)  # an empty feed has all measures as well
    found = dist.distribution_distance(feeds[0].union(feeds[1]).union(none), "measure", "value", "recent")
    return found.withColumnsRenamed({"first_rows": "history_rows", "second_rows": "recent_rows"})


def quake_aftershocks(merged: DataFrame, least_magnitude: float = 7.0, days: int = 365, km: float = 500.0) -> DataFrame:
    """Quakes within ``km`` in the ``days`` after each major quake: how many, and the strongest.

    The globe is cut into cubes with sides of ``km``, counted from its centre, so places within that distance lie in the same or in adjoining
    cubes, at the poles and across the 180th meridian too.
    """
    day = F.unix_date(parse_ddmmyyyy("date"))
    quakes = (merged.where((F.col("type") == "Earthquake") & F.col("year").isNotNull()).select("id", "date", "magnitude", "latitude", "longitude", day.alias("day"))
              .dropna())
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    quakes = quakes.select("id", "date", "magnitude", "day", *[p.alias(n) for n, p in zip("xyz", point)])
    cube = [F.floor(F.col(n) * EARTH_KM / km) for n in "xyz"]
    main = quakes.where(F.col("magnitude") >= least_magnitude)
    near = F.explode(F.array(*[F.struct(*[(c + d).alias(f"c{n}") for n, c, d in zip("xyz", cube, step)]) for step in product((-1, 0, 1), repeat=3)]))
    areas = main.select("id", (F.col("day") + 1).alias("first"), (F.col("day") + days).alias("last"), *[F.col(n).alias(f"main_{n}") for n in "xyz"], near.alias("c"))
    later = quakes.select("day", F.col("magnitude").alias("later_magnitude"), "x", "y", "z", *[c.alias(f"c{n}") for n, c in zip("xyz", cube)])
    pairs = join_intervals(later, areas.select("id", "first", "last", "main_x", "main_y", "main_z", "c.*"), "day", "first", "last", ("cx", "cy", "cz"))
    chord = F.sqrt(sum((F.col(n) - F.col(f"main_{n}")) ** 2 for n in "xyz"))
    followed = (pairs.where(2 * EARTH_KM * F.asin(F.least(chord / 2, F.lit(1.0))) <= km)
                .groupBy("id").agg(F.count("*").alias("aftershocks"), F.max("later_magnitude").alias("strongest")))
    return main.select("id", "date", "magnitude").join(followed, "id", "left").fillna(0, ["aftershocks"])


# ---------------------------------------------------------------- entry points over a data folder

def clean_quakes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_quakes(spark, data_dir)


def quake_yearly_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quake_yearly_stats(load_clean_quakes(spark, data_dir))


def quake_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_quake_etl(spark, data_dir)


def quake_magnitude_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quake_magnitude_classes(load_clean_quakes(spark, data_dir))


def strongest_quakes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strongest_quakes(load_clean_quakes(spark, data_dir))


def quake_magnitude_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quake_magnitude_profile(read_quake_feed(spark, data_dir))


def quake_moments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quake_moments(load_clean_quakes(spark, data_dir))


def magnitude_boxplot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return magnitude_boxplot(load_clean_quakes(spark, data_dir))


def depth_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return depth_density(load_clean_quakes(spark, data_dir))


def depth_magnitude_relation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return depth_magnitude_relation(load_clean_quakes(spark, data_dir))


def smooth_magnitude_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return smooth_magnitude_trend(load_clean_quakes(spark, data_dir))


def stratified_quake_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_quake_sample(load_clean_quakes(spark, data_dir))


def quake_feed_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quake_feed_validation(read_quake_feed(spark, data_dir),
                                 os.path.join(default_store(spark, data_dir), "quake_quarantine"))


def quake_network_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quake_network_shares(read_quake_feed(spark, data_dir))


def quake_hour_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quake_hour_profile(read_quake_feed(spark, data_dir))


def align_recent_quakes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_recent_quakes(read_text_table(spark, data_dir, "recent_quakes"))


def recent_place_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_place_parse(read_table(spark, data_dir, "recent_quakes"))


def quake_upsert_by_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_quake_feed(spark, data_dir)
    return quake_upsert_by_id(spark, feed, os.path.join(default_store(spark, data_dir), "quake_merged"), feed_fingerprint(feed))


def quake_feed_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quake_feed_drift(load_clean_quakes(spark, data_dir), align_recent_quakes_job(spark, data_dir))


def quake_aftershocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quake_aftershocks(quake_upsert_by_id_job(spark, data_dir))


def quake_revision_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = quake_upsert_by_id_job(spark, data_dir)
    return quake_revision_diff(load_clean_quakes(spark, data_dir), merged)


def quake_partitioned_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quake_partitioned_write(load_clean_quakes(spark, data_dir),
                                   os.path.join(default_store(spark, data_dir), "quake_detail_by_year"))


def quake_format_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quake_format_conversion(load_clean_quakes(spark, data_dir), scratch(spark, "quake_formats"))


def quake_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogue and its yearly statistics in place of the earlier ones."""
    store = default_store(spark, data_dir)
    write_collection(quake_catalogue(quake_upsert_by_id_job(spark, data_dir), read_text_table(spark, data_dir, "recent_quakes")),
                     store, "quake_catalogue")
    catalogue = read_collection(spark, store, "quake_catalogue")
    write_collection(quake_yearly_stats(catalogue.withColumn("year", F.year("event_date"))), store, "quake_catalogue_years")
    return catalogue


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Independent statements of what the queries return, over tables registered as
# views under their own names; the tests compare the Spark jobs with them.

def _sql_decimal(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END")


CLEAN_QUAKES_SQL = f"""
SELECT date, {_sql_decimal('latitude')} AS latitude, {_sql_decimal('longitude')} AS longitude, type,
       {_sql_decimal('depth')} AS depth, {_sql_decimal('magnitude')} AS magnitude, magnitude_type, id,
       CAST(CASE WHEN regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                 THEN year(try_strptime(date, '%d/%m/%Y')) END AS INTEGER) AS year
FROM quake_feed
"""

QUAKE_YEARLY_STATS_SQL = f"""
SELECT year, count(*) AS counts, avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude
FROM ({CLEAN_QUAKES_SQL}) q WHERE year IS NOT NULL GROUP BY year
"""

QUAKE_MAGNITUDE_CLASSES_SQL = f"""
SELECT year, class, count(*) AS quakes, max(magnitude) AS max_magnitude FROM (
  SELECT year, magnitude, CASE WHEN magnitude >= 8 THEN 'great' WHEN magnitude >= 7 THEN 'major'
                               WHEN magnitude >= 6 THEN 'strong' WHEN magnitude >= 5 THEN 'moderate' END AS class
  FROM ({CLEAN_QUAKES_SQL}) q WHERE magnitude IS NOT NULL AND year IS NOT NULL) t
WHERE class IS NOT NULL GROUP BY year, class
"""

STRONGEST_QUAKES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY magnitude DESC, id ASC NULLS LAST, date ASC NULLS LAST) AS INTEGER) AS position,
       id, date, magnitude, latitude, longitude
FROM ({CLEAN_QUAKES_SQL}) q WHERE magnitude IS NOT NULL
ORDER BY magnitude DESC, id ASC NULLS LAST, date ASC NULLS LAST LIMIT 10
"""

QUAKE_MOMENTS_SQL = f"""
WITH d AS (SELECT magnitude_type, magnitude AS m, depth FROM ({CLEAN_QUAKES_SQL}) q
           WHERE magnitude IS NOT NULL AND depth IS NOT NULL),
     c AS (SELECT *, m - avg(m) OVER (PARTITION BY magnitude_type) AS dm FROM d)
SELECT magnitude_type, count(*) AS n, avg(m) AS mean, stddev_samp(m) AS sd_samp, var_pop(m) AS var_pop,
       CASE WHEN var_pop(m) > 0 THEN avg(dm*dm*dm) / pow(avg(dm*dm), 1.5) END AS skewness,
       CASE WHEN var_pop(m) > 0 THEN avg(dm*dm*dm*dm) / pow(avg(dm*dm), 2) - 3 END AS kurtosis,
       covar_samp(depth, m) AS covar_samp
FROM c GROUP BY magnitude_type
"""

MAGNITUDE_BOXPLOT_SQL = f"""
WITH d AS (SELECT magnitude_type, magnitude AS m FROM ({CLEAN_QUAKES_SQL}) q WHERE magnitude IS NOT NULL),
     s AS (SELECT magnitude_type, count(*) AS n, quantile_cont(m, 0.25) AS q1, quantile_cont(m, 0.5) AS median,
                  quantile_cont(m, 0.75) AS q3 FROM d GROUP BY magnitude_type)
SELECT s.magnitude_type, s.n, s.q1, s.median, s.q3,
       min(CASE WHEN m >= q1 - 1.5*(q3-q1) THEN m END) AS lower_whisker,
       max(CASE WHEN m <= q3 + 1.5*(q3-q1) THEN m END) AS upper_whisker,
       count(*) FILTER (WHERE m < q1 - 1.5*(q3-q1) OR m > q3 + 1.5*(q3-q1)) AS outliers
FROM d JOIN s ON d.magnitude_type IS NOT DISTINCT FROM s.magnitude_type
GROUP BY s.magnitude_type, s.n, s.q1, s.median, s.q3
"""

DEPTH_MAGNITUDE_RELATION_SQL = f"""
WITH d AS (SELECT magnitude_type, depth, magnitude FROM ({CLEAN_QUAKES_SQL}) q
           WHERE magnitude IS NOT NULL AND depth IS NOT NULL)
SELECT magnitude_type, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(depth) > 0 AND var_pop(magnitude) > 0 THEN corr(depth, magnitude) END AS corr,
       CASE WHEN count(*) >= 2 AND var_pop(depth) > 0 AND var_pop(magnitude) > 0 THEN regr_slope(magnitude, depth) END AS slope,
       count(DISTINCT (floor(depth/50), floor(magnitude/0.5))) AS cells
FROM d GROUP BY magnitude_type
"""

QUAKE_FEED_VALIDATION_SQL = f"""
WITH f AS (SELECT *, {_sql_decimal('latitude')} AS lat, {_sql_decimal('longitude')} AS lon FROM quake_feed),
     c AS (SELECT
        count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                                   AND try_strptime(date, '%d/%m/%Y') IS NOT NULL, false)) AS bad_date,
        count(*) FILTER (WHERE {_sql_decimal('magnitude')} IS NULL) AS bad_magnitude,
        count(*) FILTER (WHERE lat IS NULL OR lon IS NULL OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180) AS bad_position,
        count(*) FILTER (WHERE {_sql_decimal('depth')} IS NULL) AS bad_depth,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM quake_feed)) AS repeated_row FROM f)
SELECT 'bad_date' AS rule, bad_date AS violations FROM c UNION ALL
SELECT 'bad_magnitude', bad_magnitude FROM c UNION ALL SELECT 'bad_position', bad_position FROM c UNION ALL
SELECT 'bad_depth', bad_depth FROM c UNION ALL SELECT 'repeated_row', repeated_row FROM c
"""

ALIGN_RECENT_QUAKES_SQL = f"""
SELECT time AS date, {_sql_decimal('latitude')} AS latitude, {_sql_decimal('longitude')} AS longitude,
       {_sql_decimal('mag')} AS magnitude, {_sql_decimal('depth')} AS depth FROM recent_quakes
"""

RECENT_PLACE_PARSE_SQL = """
SELECT id,
  CASE WHEN m THEN TRY_CAST(regexp_extract(place, '^([0-9]+)km ([NESW]{1,3}) of ([^,]*), (.*)$', 1, 's') AS INTEGER) END AS distance_km,
  CASE WHEN m THEN regexp_extract(place, '^([0-9]+)km ([NESW]{1,3}) of ([^,]*), (.*)$', 2, 's') END AS direction,
  CASE WHEN m THEN regexp_extract(place, '^([0-9]+)km ([NESW]{1,3}) of ([^,]*), (.*)$', 3, 's') END AS locality,
  CASE WHEN m THEN regexp_extract(place, '^([0-9]+)km ([NESW]{1,3}) of ([^,]*), (.*)$', 4, 's') END AS region,
  m AS matched
FROM (SELECT *, coalesce(regexp_matches(place, '^([0-9]+)km ([NESW]{1,3}) of ([^,]*), (.*)$', 's'), false) AS m
      FROM recent_quakes)
"""

QUAKE_UPSERT_BY_ID_SQL = f"""
WITH q AS (SELECT * , row_number() OVER () AS pos FROM ({CLEAN_QUAKES_SQL}) c)
SELECT id, date, latitude, longitude, type, depth, magnitude, magnitude_type, year
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos DESC) AS r FROM q WHERE id IS NOT NULL)
WHERE r = 1
"""

QUAKE_REVISION_DIFF_SQL = f"""
SELECT * FROM ({CLEAN_QUAKES_SQL}) c WHERE id IS NOT NULL
EXCEPT
SELECT date, latitude, longitude, type, depth, magnitude, magnitude_type, id, year FROM ({QUAKE_UPSERT_BY_ID_SQL}) u
"""

QUAKE_NETWORK_SHARES_SQL = """
SELECT source, rows, round_even(100.0 * rows / sum(rows) OVER (), 2) AS share,
       CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank
FROM (SELECT source, count(*) AS rows FROM quake_feed GROUP BY source)
"""

QUAKE_HOUR_PROFILE_SQL = """
SELECT type, weekday, hour, count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY type) AS share
FROM (SELECT type,
             CAST(CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                       THEN isodow(try_strptime(date, '%d/%m/%Y')) END AS INTEGER) AS weekday,
             CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}') THEN CAST(left(time, 2) AS INTEGER) END AS hour
      FROM quake_feed)
GROUP BY type, weekday, hour
"""

QUAKE_CATALOGUE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (id) * FROM recent_quakes)
SELECT id, 'history' AS feed, CASE WHEN regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
       THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS event_date, lower(trim(type)) AS type,
       latitude, longitude, depth, magnitude, lower(trim(magnitude_type)) AS magnitude_type
FROM ({QUAKE_UPSERT_BY_ID_SQL}) h WHERE id NOT IN (SELECT id FROM r WHERE id IS NOT NULL)
UNION ALL
SELECT id, 'recent', TRY_CAST(time[1:10] AS DATE), lower(trim(type)), {_sql_decimal('latitude')}, {_sql_decimal('longitude')},
       {_sql_decimal('depth')}, {_sql_decimal('mag')}, lower(trim(mag_type)) FROM r
"""

QUAKE_AFTERSHOCKS_SQL = f"""
WITH q AS (SELECT id, date, magnitude, strptime(date, '%d/%m/%Y')::DATE AS day, radians(latitude) AS lat, radians(longitude) AS lon
           FROM ({QUAKE_UPSERT_BY_ID_SQL}) u
           WHERE type = 'Earthquake' AND year IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND magnitude IS NOT NULL)
SELECT m.id, any_value(m.date) AS date, any_value(m.magnitude) AS magnitude, count(a.id) AS aftershocks, max(a.magnitude) AS strongest
FROM q m LEFT JOIN q a ON a.day - m.day BETWEEN 1 AND 365
     AND 2 * 6371 * asin(sqrt(sin((a.lat - m.lat) / 2) ** 2 + cos(a.lat) * cos(m.lat) * sin((a.lon - m.lon) / 2) ** 2)) <= 500
WHERE m.magnitude >= 7
GROUP BY m.id
"""

QUAKE_FEED_DRIFT_SQL = f"""
WITH v AS (SELECT measure, value, 1 AS h, 0 AS r FROM ({CLEAN_QUAKES_SQL}) UNPIVOT (value FOR measure IN (latitude, longitude, depth, magnitude))
           UNION ALL
           SELECT measure, value, 0, 1 FROM ({ALIGN_RECENT_QUAKES_SQL}) UNPIVOT (value FOR measure IN (latitude, longitude, depth, magnitude))),
     n AS (SELECT measure, sum(h) AS history_rows, sum(r) AS recent_rows FROM v GROUP BY measure),
     c AS (SELECT measure, sum(h) OVER w AS h, sum(r) OVER w AS r FROM v WINDOW w AS (PARTITION BY measure ORDER BY value))
SELECT measure, CAST(any_value(history_rows) AS BIGINT) AS history_rows, CAST(any_value(recent_rows) AS BIGINT) AS recent_rows,
       max(abs(h / history_rows - r / recent_rows)) AS statistic
FROM c JOIN n USING (measure) GROUP BY measure
"""
