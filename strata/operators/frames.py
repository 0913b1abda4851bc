"""General table operators: readers, ordinals, slicing, sequences, joins, panels, summaries.

Row positions are never taken from a window without a partition.  ``with_ordinal``
range-partitions the table on its order, numbers rows inside each partition,
and adds the running count of the preceding partitions, which is a table with
one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.distributions import null_safe_join
from strata.operators.scalars import with_scalars


# ---------------------------------------------------------------- readers

def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column as text (no inference)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def sanitise_name(name: str) -> str:
    """Column names usable without quoting: non-alphanumerics become underscores, lower case."""
    out = "".join(ch if ch.isalnum() else "_" for ch in name.strip()).strip("_").lower()
    return out or "column"


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | None = None,
                   null_value: str = "NA") -> DataFrame:
    """Typed CSV: quoted commas and doubled quotes, ``NA`` as NULL, names sanitised."""
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("nullValue", null_value))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.toDF(*[sanitise_name(c) for c in df.columns])


def read_json_document(spark: SparkSession, path: str, schema: StructType | None = None,
                       envelope: str | None = None, required: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Multi-line JSON documents (one per file, parallel across files), optionally unwrapped.

    Returns (valid rows, rows missing a required field).  ``envelope`` names an
    array field whose elements are the records.
    """
    reader = spark.read.option("multiLine", True)
    df = (reader.schema(schema) if schema is not None else reader).json(path)
    if envelope:
        df = df.select(F.explode(envelope).alias("__r")).select("__r.*")
    if not required:
        return df, df.limit(0)
    missing = None
    for c in required:
        m = F.col(c).isNull()
        missing = m if missing is None else missing | m
    return df.where(~missing), df.where(missing)


# ---------------------------------------------------------------- ordinals and positions

def with_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position under ``order`` (which should be a total order)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("__id", F.monotonically_increasing_id())
    tagged = tagged.withColumn("__part", F.shiftright("__id", 33)).withColumn(
        "__pos", F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition.
    offsets = sizes.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__off"))
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(name, F.col("__off") + F.col("__pos") + 1)
            .drop("__id", "__part", "__pos", "__off"))


def head_tail(df: DataFrame, order: list[str], n: int = 6, tail: bool = False) -> DataFrame:
    """First (or, with ``tail``, last) ``n`` rows under the order of the named columns, as a top-k."""
    cols = [F.col(c).desc_nulls_first() if tail else F.col(c).asc_nulls_last() for c in order]
    return df.orderBy(*cols).limit(n)


def slice_rows(df: DataFrame, order: list[Column], positions: list[int] | None = None,
               ranges: list[tuple[int, int]] | None = None, exclude: bool = False) -> DataFrame:
    """Pick (or drop) 1-based positions and inclusive ranges of positions."""
    ranked = with_ordinal(df, order, "__ord")
    cond = F.lit(False)
    if positions:
        cond = cond | F.col("__ord").isin(positions)
    for lo, hi in ranges or []:
        cond = cond | F.col("__ord").between(lo, hi)
    return ranked.where(~cond if exclude else cond).drop("__ord")


def assign_cyclic(df: DataFrame, order: list[Column], values: list, name: str) -> DataFrame:
    """Recycle a short list of values down the rows in order (position 1 gets values[0])."""
    ranked = with_ordinal(df, order, "__ord")
    arr = F.array(*[F.lit(v) for v in values])
    return ranked.withColumn(name, F.element_at(arr, (F.pmod(F.col("__ord") - 1, F.lit(len(values))) + 1).cast("int"))) \
        .drop("__ord")


def bind_columns(frames: list[DataFrame], order: list[list[Column]]) -> DataFrame:
    """Zip equal-length tables side by side by position."""
    out = None
    for df, o in zip(frames, order):
        ranked = with_ordinal(df, o, "__ord")
        out = ranked if out is None else out.join(ranked, "__ord")
    return out.drop("__ord")


def bind_rows(frames: dict[str, DataFrame], source: str = "source") -> DataFrame:
    """Stack tables by column name, labelling each row with the name of its table."""
    out = None
    for label, df in frames.items():
        part = df.withColumn(source, F.lit(label))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------- generated rows

def generate_sequence(spark: SparkSession, start: float, stop: float | None = None, by: float | None = None,
                      length: int | None = None) -> DataFrame:
    """Arithmetic sequence by step or by length, as rows (``position``, ``value``)."""
    if length is None:
        if by is None or stop is None:
            raise ValueError("give stop and by, or length")
        length = int((stop - start) / by + 1e-10) + 1
    elif by is None:
        by = 0.0 if length <= 1 else (stop - start) / (length - 1)
    return spark.range(length).select((F.col("id") + 1).alias("position"),
                                      (F.lit(start) + F.col("id") * F.lit(by)).alias("value"))


def repeat_rows(df: DataFrame, each: int = 1, times: int = 1) -> DataFrame:
    """Repeat every row ``each`` times, and the whole table ``times`` times, with copy numbers."""
    return (df.withColumn("__each", F.explode(F.sequence(F.lit(1), F.lit(each))))
            .withColumn("__time", F.explode(F.sequence(F.lit(1), F.lit(times))))
            .withColumnRenamed("__each", "copy_within").withColumnRenamed("__time", "copy_round"))


def random_normal(spark: SparkSession, n: int, mean: float = 0.0, sd: float = 1.0, seed: int = 42) -> DataFrame:
    """``n`` normally distributed values, seeded."""
    return spark.range(n).select(F.col("id"), (F.randn(seed) * sd + mean).alias("value"))


def explode_parallel(df: DataFrame, columns: list[str], mode: str = "aligned") -> DataFrame:
    """Expand sibling arrays: element by element (``aligned``) or as a product (``product``)."""
    keep = [c for c in df.columns if c not in columns]
    if mode == "aligned":
        return df.select(*keep, F.inline(F.arrays_zip(*columns)))
    if mode != "product":
        raise ValueError("mode is 'aligned' or 'product'")
    out = df
    for c in columns:
        out = out.withColumn(c, F.explode(c))
    return out


# ---------------------------------------------------------------- joins

def join_on_keys(frames: list[DataFrame], keys: list[str], suffixes: list[str] | None = None) -> DataFrame:
    """Inner equi-join of several tables on shared keys; clashing names get suffixes."""
    suffixes = suffixes or [f"_{i}" for i in range(len(frames))]
    out = None
    for i, df in enumerate(frames):
        if out is not None:
            clash = {c.lower() for c in out.columns} & {c.lower() for c in df.columns} - {k.lower() for k in keys}
            df = df.select(*[F.col(c).alias(c + suffixes[i]) if c.lower() in clash else F.col(c) for c in df.columns])
        out = df if out is None else out.join(df, keys)
    return out


def merge_tables(left: DataFrame, right: DataFrame, left_on: str, right_on: str, how: str = "inner") -> DataFrame:
    """Join on differently named keys; the left key name stays."""
    return left.join(right, left[left_on] == right[right_on], how).drop(right[right_on])


def left_enrich(left: DataFrame, right: DataFrame, keys: list[str], null_keys_match: bool = False) -> DataFrame:
    """Left outer join; unmatched attributes are NULL.  NULL keys match only when asked."""
    return null_safe_join(left, right, keys, "left") if null_keys_match else left.join(right, keys, "left")


# ---------------------------------------------------------------- aggregates

def count_by(df: DataFrame, keys: list[str], keep_null: bool = True) -> DataFrame:
    """Frequency table; ``keep_null=False`` drops rows with a NULL key first."""
    data = df if keep_null else df.dropna(subset=keys)
    return data.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def global_totals(df: DataFrame, cols: list[str]) -> DataFrame:
    """Row count plus the non-null count and sum of each column, in one aggregate."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count(c).alias(f"{c}_non_null") for c in cols],
                  *[F.sum(c).alias(f"{c}_sum") for c in cols])


def describe_table(df: DataFrame) -> DataFrame:
    """Rows, columns, and each column's name and type."""
    spark = df.sparkSession
    fields = spark.createDataFrame([(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
                                   "position int, name string, type string")
    # One row of counts.
    counts = df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))
    return with_scalars(fields, counts)


def distinct_aggregates(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct(col).alias("distinct_count"), F.sum_distinct(col).alias("distinct_sum"))


def central_stats(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Mode (smallest on ties), median, mean absolute deviation around the mean, standard error."""
    base = df.where(F.col(col).isNotNull())
    agg = base.groupBy(*keys).agg(F.mode(col, deterministic=True).alias("mode"), F.median(col).alias("median"),
                                  F.avg(col).alias("mean"), F.stddev_samp(col).alias("__sd"),
                                  F.count(F.lit(1)).alias("n"))
    mad = (null_safe_join(base.select(*keys, col), agg.select(*keys, "mean"), keys)
           .groupBy(*keys).agg(F.avg(F.abs(F.col(col) - F.col("mean"))).alias("mad")))
    out = null_safe_join(agg, mad, keys)
    return out.select(*keys, "n", "mode", "median", "mean", "mad", (F.col("__sd") / F.sqrt("n")).alias("sem"))


def flag_threshold(df: DataFrame, col: str, cutoff: float, yes: str, no: str, name: str) -> DataFrame:
    """Label ``col >= cutoff``; NULL gets the ``no`` label."""
    return df.withColumn(name, F.when(F.col(col) >= cutoff, F.lit(yes)).otherwise(F.lit(no)))


def relabel_ranked(counts: DataFrame, rank_col: str, label_col: str, labels: dict[int, str]) -> DataFrame:
    """Replace the label at given ranks (an explicit rank -> label mapping)."""
    expr = F.col(label_col)
    for rank, label in labels.items():
        expr = F.when(F.col(rank_col) == rank, F.lit(label)).otherwise(expr)
    return counts.withColumn(label_col, expr)


def share_of_total(df: DataFrame, count_col: str, label_col: str, by: list[str] | None = None,
                   digits: int = 2) -> DataFrame:
    """Percent of the (group) total, rounded half-even, with a ``"12.5% (label)"`` caption."""
    total = F.sum(count_col).over(Window.partitionBy(*by)) if by else None
    if total is None:
        tot = df.agg(F.sum(count_col).alias("__total"))
        # One row of totals.
        df = with_scalars(df, tot)
        total = F.col("__total")
    share = F.bround(F.lit(100.0) * F.col(count_col) / total, digits)
    text = F.regexp_replace(share.cast(f"decimal(38,{digits})").cast("string"), r"\.?0+$", "")
    return df.withColumn("share", share).withColumn(
        "caption", F.concat(text, F.lit("% ("), F.col(label_col), F.lit(")"))).drop("__total")


# ---------------------------------------------------------------- panels

def panel_from_sequence(values: DataFrame, order: list[Column], value: str, nrow: int, ncol: int,
                        by_row: bool = False, row_labels: list[str] | None = None,
                        col_labels: list[str] | None = None) -> DataFrame:
    """Lay a sequence out as an nrow x ncol panel (column-major unless ``by_row``), with axis labels."""
    ranked = with_ordinal(values, order, "__ord").where(F.col("__ord") <= nrow * ncol)
    i = F.col("__ord") - 1
    row = (F.floor(i / ncol) if by_row else F.pmod(i, F.lit(nrow))) + 1
    col = (F.pmod(i, F.lit(ncol)) if by_row else F.floor(i / nrow)) + 1
    out = ranked.select(row.cast("int").alias("row"), col.cast("int").alias("col"), F.col(value).alias("value"))
    if row_labels:
        out = out.withColumn("row_label", F.element_at(F.array(*map(F.lit, row_labels)), F.col("row")))
    if col_labels:
        out = out.withColumn("col_label", F.element_at(F.array(*map(F.lit, col_labels)), F.col("col")))
    return out


def panel_slice(panel: DataFrame, rows: list | None = None, cols: list | None = None,
                row_key: str = "row", col_key: str = "col") -> DataFrame:
    """Cells of chosen rows and columns; always a table."""
    out = panel
    if rows is not None:
        out = out.where(F.col(row_key).isin(rows))
    if cols is not None:
        out = out.where(F.col(col_key).isin(cols))
    return out


def panel_transpose(panel: DataFrame, row_key: str = "row", col_key: str = "col") -> DataFrame:
    """Swap the two axes of a long panel (no shuffle: the keys are renamed)."""
    return (panel.withColumnRenamed(row_key, "__r").withColumnRenamed(col_key, row_key)
            .withColumnRenamed("__r", col_key))


def panel_ratio(a: DataFrame, b: DataFrame, keys: list[str], value: str = "value",
                digits: int | None = None) -> DataFrame:
    """Cell-wise a / b (NULL for a zero or missing divisor), optionally rounded half-even."""
    j = a.select(*keys, F.col(value).alias("__a")).join(b.select(*keys, F.col(value).alias("__b")), keys)
    ratio = F.try_divide(F.col("__a"), F.col("__b"))
    return j.select(*keys, (F.bround(ratio, digits) if digits is not None else ratio).alias("ratio"))


def matrix_product(a: DataFrame, b: DataFrame) -> DataFrame:
    """Product of two long matrices (row, col, value): join on the inner index, sum the products."""
    left = a.select(F.col("row"), F.col("col").alias("__k"), F.col("value").alias("__a"))
    right = b.select(F.col("row").alias("__k"), F.col("col"), F.col("value").alias("__b"))
    return (left.join(right, "__k").groupBy("row", "col")
            .agg(F.sum(F.col("__a") * F.col("__b")).alias("value")))
