"""Secret scan with corpus-wide ownership frequency.

A credential that many repositories of many owners contain is an example out of
some documentation; one that a single owner has looks live.  Candidates are
found with Spark's own string functions, hashed, and counted over the distinct
repositories and owners of the whole corpus.  No Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_root
from strata.sources.tables import read_table

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: (kind, pattern, group that holds the value, least length of the value), in the order that breaks ties.
KINDS = (
    ("assign", ASSIGNMENT, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
#: Long strings of letters and digits without a telling context: reported only where they look live.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{24,}", 0, 24)

SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,value:bigint>"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], piece: int = 256) -> Column:
    """The values combined up to each place, from 0 on; ``combine`` is a sum or a maximum.

    A list that grows is copied at each step, so lists grow to ``piece`` values only, each starting from 0, and the pieces are joined in the end.
    """
    zero = F.array(F.lit(0).cast("bigint"))
    grow = lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x)))
    numbers = lambda all_values: F.sequence(F.lit(0), F.greatest(F.floor((F.size(all_values) - 1) / piece), F.lit(0)))
    pieces = bound(values, lambda v: F.transform(numbers(v), lambda k: F.aggregate(F.slice(v, (k * piece + 1).cast("int"), piece), zero, grow)))
    joined = lambda p: F.arrays_zip(p.alias("own"), F.aggregate(p, zero, lambda done, own: grow(done, F.element_at(own, -1))).alias("before"))
    return bound(pieces, lambda p: F.flatten(F.transform(F.slice(joined(p), F.lit(1), F.size(p)), lambda z: F.transform(
        F.slice(z["own"], 2, piece), lambda x: combine(z["before"], x)))))


def spans_of(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All leftmost, non-overlapping matches as ``SPAN`` structs: code points from 0, end exclusive.

    The text between the matches gives their positions.  ``value`` is a 64-bit hash of the credential.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    matches = F.transform(F.arrays_zip(whole.alias("whole"), values.alias("value"), F.split(text, pattern, -1).alias("gap")), lambda m: F.struct(
        F.length(m["gap"]).cast("bigint").alias("gap"), F.length(m["whole"]).cast("bigint").alias("whole"), F.length(m["value"]).alias("size"),
        F.xxhash64(m["value"]).alias("value")))
    matches = F.filter(matches, lambda m: m["whole"].isNotNull())  # the text after the last match stands alone

    def placed(found: Column) -> Column:
        ends = running(F.transform(found, lambda m: m["gap"] + m["whole"]), lambda a, b: a + b)
        kept = F.filter(F.arrays_zip(found.alias("m"), ends.alias("end")), lambda z: z["m"]["size"] >= least)
        return F.transform(kept, lambda z: F.struct((z["end"] - z["m"]["whole"]).alias("start"), F.lit(rank).alias("rank"), z["end"].alias("end"),
                                                    F.lit(kind).alias("kind"), z["m"]["value"].alias("value")))

    return F.when(F.regexp_like(text, F.lit(pattern)), bound(matches, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def candidate_spans(text: Column) -> Column:
    """Spans of all KINDS and of OPAQUE strings by start."""
    return F.array_sort(F.concat(*[spans_of(text, i, *kind) for i, kind in enumerate((*KINDS, OPAQUE))]))


def scan_secrets(docs: DataFrame, text: str = "text", repository: str = "source", owner: str = "source",
                 copied_repositories: int = 3, copied_owners: int = 3) -> DataFrame:
    """Add ``secrets``: an array of ``(start, end, kind, value, repositories, owners, live)`` by start, for every row.

    ``live`` is false where at least ``copied_repositories`` repositories and ``copied_owners`` owners hold the
    same value; null repositories and owners count as one each.  OPAQUE spans stay only if live and clear of
    other spans.  Null and empty texts have no secrets; repeated rows are scanned alike and add no owner.  A
    column named ``secrets`` is replaced; other columns and all rows stay.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("secrets") if "secrets" != text else docs
    found = docs.withColumn("__spans", candidate_spans(F.coalesce(F.col(text), F.lit(""))))
    # Only rows with candidates need the counts.  Written once, their row numbers hold in all later steps.
    holders = found.where(F.size("__spans") > 0).withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    held = holders.select("__row", F.explode("__spans").alias("s"), F.col(repository).alias("r"), F.col(owner).alias("o"))
    values = held.select(F.col("s.value").alias("value"), "r", "o").distinct()  # a hot value shrinks to its owners here
    reach = values.groupBy("value").agg(
        *[(F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(n) for c, n in (("r", "repositories"), ("o", "owners"))])
    judged = (held.select("__row", "s.*").join(reach, "value")
              .withColumn("live", (F.col("repositories") < copied_repositories) | (F.col("owners") < copied_owners))
              .groupBy("__row").agg(F.array_sort(F.collect_list(F.struct(
                  "start", "rank", "end", "kind", "value", "repositories", "owners", "live"))).alias("__all")))
    base = F.filter("__all", lambda s: s["rank"] < len(KINDS))
    clear = F.filter("__all", lambda s: (s["rank"] < len(KINDS)) | (s["live"] & ~F.exists(
        base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
    shown = F.transform(clear, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"),
                                                  s["repositories"].alias("repositories"), s["owners"].alias("owners"), s["live"].alias("live")))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    with_secrets = holders.join(judged, "__row").select(*columns, shown.alias("secrets"))
    kind = with_secrets.schema["secrets"].dataType
    without = found.where(F.size("__spans") == 0).select(*columns, F.array().cast(kind).alias("secrets"))
    return without.unionByName(with_secrets)


def redact_secrets(scanned: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace the live secrets in ``text`` by ``mark`` and drop ``secrets``; overlapping spans get one mark."""
    live = F.filter("secrets", lambda s: s["live"])

    def cut(spans: Column) -> Column:
        """The text before each span that starts after all earlier ones, a mark, and the text after the last."""
        ends = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        both = bound(ends, lambda e: F.arrays_zip(spans.alias("s"), F.concat(F.array(F.lit(0).cast("bigint")), e).alias("at")))
        piece = lambda z: F.when(z["s"].isNull(), F.substring(F.col(text), z["at"].cast("int") + 1, F.length(text))).when(
            z["s"]["start"] >= z["at"], F.concat(F.substring(F.col(text), z["at"].cast("int") + 1, (z["s"]["start"] - z["at"]).cast("int")), F.lit(mark))).otherwise("")
        return F.array_join(F.transform(both, piece), "")

    return scanned.withColumn(text, F.when(F.size(live) > 0, bound(live, cut)).otherwise(F.col(text))).drop("secrets")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str, kinds: Sequence[str] = tuple(k[0] for k in KINDS)) -> DataFrame:
    """Secrets of every document, with the number that look live; a source is repository and owner in one."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in kinds], F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
