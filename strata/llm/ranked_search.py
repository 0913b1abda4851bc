"""Ranked search: the best documents for each of many questions, scored by their common terms.

Terms belong to owners, the rarest terms to the first owner.  Questions travel from owner to owner as bundles that hold their terms and
what each document has scored so far.  At an owner, a bundle meets the occurrences of that owner's terms and adds their integer contributions.
Documents are dealt into slices, and a bundle goes the same way in each slice, so a task holds a bounded number of scores.
Before a bundle moves on, it drops documents that can't reach the best ones of their slice any more, whatever the terms still to come are worth.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from strata.llm import texts
from strata.operators.ranking import top_k_per_group
from strata.session import checkpoint_root
from strata.sources.tables import read_table

#: Least weights of the terms of each owner but the last: terms in fewer than about 1 and 14 % of the documents.
OWNERS = (4600, 2000)
#: Scores that one task holds at most, and documents of a slice at most.
SCORES, SLICE_DOCUMENTS = 1 << 20, 2048
#: Terms are looked up in a table of this size, whatever their number.
TABLE_BITS = 22
#: No term of weight 1 adds more to a document's score.
MOST = 1_000_000

_TERMS = StructType([StructField("length", LongType()), StructField("terms", ArrayType(LongType())), StructField("counts", ArrayType(IntegerType()))])


def slots(terms: Column) -> Column:
    return terms.bitwiseAND(F.lit((1 << TABLE_BITS) - 1)).cast("int")


def lookup_table(pairs: DataFrame) -> np.ndarray:
    """A table of fixed size from ``(slot, mark)``: the sum of the different marks (powers of 2) of each slot."""
    found = pairs.distinct().toArrow()  # no more rows than the table has slots and marks
    table = np.zeros(1 << TABLE_BITS, np.uint8)
    np.bitwise_or.at(table, found["slot"].to_numpy(), found["mark"].to_numpy().astype(np.uint8))
    return table


def term_counts(wanted: np.ndarray | None = None) -> Callable[[Column], Column]:
    """A column function: text to its number of terms, its different terms as hashes and how often it has each.

    With ``wanted``, only terms whose slot is set there are listed; a few others may slip in.
    """
    @F.arrow_udf(_TERMS)
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = []
            for first, last, data, offsets in texts.chunks(column):
                starts, ends, bounds = texts.word_spans(data, offsets)
                hashes, row = texts.word_hashes(data, starts, ends).view(np.int64), texts.rows_of(bounds)
                if wanted is not None:
                    keep = wanted[hashes & ((1 << TABLE_BITS) - 1)] > 0
                    hashes, row = hashes[keep], row[keep]
                order = np.lexsort((hashes, row))
                hashes, row = hashes[order], row[order]
                new = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])))[:len(hashes)])
                cuts = pa.array(np.searchsorted(row[new], np.arange(last - first + 1)), pa.int32())
                parts.append(pa.StructArray.from_arrays([
                    pa.array(np.diff(bounds)), pa.ListArray.from_arrays(cuts, pa.array(hashes[new])),
                    pa.ListArray.from_arrays(cuts, pa.array(np.diff(new, append=len(hashes)), pa.int32()))], names=_TERMS.names))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([
                ("length", pa.int64()), ("terms", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))]))

    return counted


def _flat(table: pa.Table, name: str, field: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(values, bounds)`` of a column of lists."""
    column = table[name].combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    values = column.flatten()
    return (values if field is None else values.field(field)).to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))))


def owner_stage(owner: int, documents: int, words: int, best: int, last: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What an owner does with the bundles of one slice: add the contributions of its terms, then drop or, at the end, choose documents."""

    def visit(bundles: pa.Table, occurrences: pa.Table) -> pa.Table:
        occurrences = occurrences.sort_by("row")  # so places mean the same documents at all owners
        count = len(occurrences)
        norm = 8 * (25 + 75 * occurrences["length"].to_numpy() * documents // words)
        term, cuts = _flat(occurrences, "terms")
        often = _flat(occurrences, "counts")[0].astype(np.int64)
        place = texts.rows_of(cuts)
        order = np.argsort(term, kind="stable")
        term, place, often = term[order], place[order], often[order]
        worth = 1_000_000_000 * often // (1000 * often + norm[place])
        asked, asked_cuts = _flat(bundles, "asked", "term")
        factor, owners = _flat(bundles, "asked", "factor")[0], _flat(bundles, "asked", "owner")[0]
        places, score_cuts = _flat(bundles, "places")
        scores = _flat(bundles, "scores")[0]
        low, high = np.searchsorted(term, asked), np.searchsorted(term, asked, "right")
        out_places, out_scores = [], []
        for i in range(len(bundles)):
            total = np.zeros(count, np.int64)
            total[places[score_cuts[i]:score_cuts[i + 1]]] = scores[score_cuts[i]:score_cuts[i + 1]]
            own = slice(asked_cuts[i], asked_cuts[i + 1])
            for a, b, f, o in zip(low[own].tolist(), high[own].tolist(), factor[own].tolist(), owners[own].tolist(), strict=True):
                if o == owner:
                    total[place[a:b]] += f * worth[a:b]
            found = np.flatnonzero(total)
            if len(found) > best:
                reached = np.partition(total[found], -best)[-best]
                found = found[total[found] + MOST * int(factor[own][owners[own] > owner].sum()) >= reached]
            out_places.append(found)
            out_scores.append(total[found])
        sizes = [len(p) for p in out_places]
        all_places = np.concatenate(out_places) if sizes else np.empty(0, np.int64)
        all_scores = np.concatenate(out_scores) if sizes else np.empty(0, np.int64)
        if last:
            item = np.repeat(np.arange(len(bundles)), sizes)
            return pa.table({"item_id": bundles["item_id"].take(pa.array(item)), "doc_id": occurrences["doc_id"].take(pa.array(all_places)),
                             "score": pa.array(all_scores)})
        bounds = pa.array(np.cumsum([0, *sizes]), pa.int32())
        return pa.table({"slice": bundles["slice"], "item_id": bundles["item_id"], "asked": bundles["asked"],
                         "places": pa.ListArray.from_arrays(bounds, pa.array(all_places, pa.int32())),
                         "scores": pa.ListArray.from_arrays(bounds, pa.array(all_scores))})

    return visit


def search(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of each item, by falling score, equal ones by rising ``doc_id``.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z as a-z.  A document scores for each term of the item,
    repeats included, the more the rarer the term is and the more often the document has it for its length.  Documents without a common term are not listed.
    Null texts have no terms.  Repeated rows of ``items`` count once, and several texts of one item are searched together; repeated rows of ``docs`` are ranked
    each by itself.  Other columns play no part.
    """
    spark = docs.sparkSession
    asked = (items.select("item_id", "text").distinct().select("item_id", term_counts()("text").alias("t"))
             .select("item_id", F.explode(F.arrays_zip("t.terms", "t.counts")).alias("t"))
             .groupBy("item_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("repeats")))
    wanted = lookup_table(asked.select(slots(F.col("term")).alias("slot"), F.lit(1).alias("mark")))
    folder = f"{checkpoint_root(spark)}/search-{uuid.uuid4().hex}"
    (docs.select("doc_id", term_counts(wanted)("text").alias("t")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "t.*")
     .where("length > 0").write.parquet(folder))
    found = spark.read.parquet(folder)
    documents, words = found.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1)))
    owner = sum(((F.col("weight") < least).cast("int") for least in OWNERS), F.lit(0))
    asked = (asked.join(held, "term").withColumn("weight", weight).where("weight > 0")
             .select("item_id", "term", (F.col("weight") * F.col("repeats")).alias("factor"), owner.alias("owner"))).checkpoint()
    owners = lookup_table(asked.select(slots(F.col("term")).alias("slot"), F.pow(F.lit(2), "owner").cast("int").alias("mark")))
    bundles = asked.groupBy("item_id").agg(F.collect_list(F.struct("owner", "term", "factor")).alias("asked"))
    slices = -(-documents // max(16, min(SLICE_DOCUMENTS, SCORES // max(bundles.count(), 1)))) or 1
    bundles = bundles.select(F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "item_id", "asked",
                             F.array().cast("array<int>").alias("places"), F.array().cast("array<bigint>").alias("scores"))

    def owned(number: int):
        @F.arrow_udf(StructType(_TERMS.fields[1:]))
        def own(terms: pa.Array, counts: pa.Array) -> pa.Array:
            values, sizes = terms.flatten().to_numpy(), terms.value_lengths().to_numpy()
            keep = np.flatnonzero(owners[values & ((1 << TABLE_BITS) - 1)] >> number & 1)
            cuts = pa.array(np.searchsorted(keep, np.concatenate(([0], np.cumsum(sizes)))), pa.int32())
            return pa.StructArray.from_arrays([pa.ListArray.from_arrays(cuts, pa.array(values[keep])),
                                               pa.ListArray.from_arrays(cuts, counts.flatten().take(pa.array(keep)))], names=["terms", "counts"])
        return own

    place = F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int").alias("slice")
    types = dict(items.dtypes) | {f"doc {k}": v for k, v in docs.dtypes}
    for number in range(len(OWNERS) + 1):
        last = number == len(OWNERS)
        occurrences = found.select(place, "row", "doc_id", "length", owned(number)("terms", "counts").alias("t")).select("slice", "row", "doc_id", "length", "t.*")
        schema = f"item_id {types['item_id']}, doc_id {types['doc doc_id']}, score long" if last else bundles.schema
        bundles = (bundles.groupBy("slice").cogroup(occurrences.groupBy("slice"))
                   .applyInArrow(owner_stage(number, documents, words, best, last), schema))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    return top_k_per_group(bundles, ["item_id"], order, best).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are most like each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
