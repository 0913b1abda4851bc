"""License scan by diagonal voting.

All rolling word triples of all texts are joined with the triples of license
notices.  A notice that stands in a text shows as many hits with one offset
between text and notice, a diagonal; neighbouring diagonals are merged, so
inserted or missing words do no harm, and a span counts when the hits cover
enough of the notice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from strata.llm import texts
from strata.sources.tables import read_table

GRAM_WORDS = 3

#: (label, notice)
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "has waived all copyright and related or neighboring rights"),
    *((label, f"{terms} {version}") for version in ("3.0", "4.0") for label, terms in (
        ("cc-by", "Commons Attribution"), ("cc-by-nc", "Attribution-NonCommercial"), ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
        ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"), ("cc-by-nd", "Attribution-NoDerivatives"), ("cc-by-sa", "Attribution-ShareAlike"))),
)
#: (label, phrase): a mention of the name alone.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

_WORDS = StructType([
    StructField("n_words", LongType()), StructField("n_base", LongType()), StructField("first_word", LongType()),
    StructField("last_word", LongType()), StructField("phrases", IntegerType()), StructField("grams", ArrayType(LongType()))])


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = texts.word_spans(data, np.array([0, len(data)]))
    return texts.word_hashes(data, starts, ends)


@F.arrow_udf(_WORDS)
def text_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number of words, places of PHRASES, which of them occur (a bit each), and the hashes of all word triples."""
    phrases = [_hashes(p) for _, p in PHRASES]
    for column in batches:
        parts = []
        for first, last, data, offsets in texts.chunks(column):
            starts, ends, bounds = texts.word_spans(data, offsets)
            hashes, row, n = texts.word_hashes(data, starts, ends), texts.rows_of(bounds), last - first
            places, bits = [np.empty(0, np.int64)], np.zeros(n, np.int32)
            for i, phrase in enumerate(phrases):
                at = np.flatnonzero(hashes[:max(len(hashes) - len(phrase) + 1, 0)] == phrase[0])
                for j in range(1, len(phrase)):
                    at = at[(hashes[at + j] == phrase[j]) & (row[at + j] == row[at])]
                places.append(at)
                bits[row[at]] |= 1 << i
            at = np.sort(np.concatenate(places))
            count = np.bincount(row[at], minlength=n)
            low, high = np.zeros(n, np.int64), np.zeros(n, np.int64)
            low[row[at[::-1]]], high[row[at]] = (at - bounds[row[at]])[::-1], at - bounds[row[at]]
            grams, _, gram_bounds = texts.shingles(hashes, bounds, GRAM_WORDS)
            none = count == 0
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.diff(bounds)), pa.array(count), pa.array(low, mask=none), pa.array(high, mask=none), pa.array(bits),
                pa.ListArray.from_arrays(pa.array(gram_bounds, pa.int32()), pa.array(grams.view(np.int64)))], names=_WORDS.names))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([
            (f, pa.list_(pa.int64()) if f == "grams" else pa.int32() if f == "phrases" else pa.int64()) for f in _WORDS.names]))


def notice_grams(spark: SparkSession, notices=NOTICES) -> DataFrame:
    """``(gram, notice, label, notice_place, notice_words)`` for the given notices."""
    rows = []
    for i, (label, notice) in enumerate(notices):
        hashes = _hashes(notice)
        grams, places, _ = texts.shingles(hashes, np.array([0, len(hashes)]), GRAM_WORDS)
        rows += [(int(g), i, label, int(p), len(hashes)) for g, p in zip(grams.view(np.int64), places, strict=True)]
    return spark.createDataFrame(rows, "gram long, notice int, label string, notice_place int, notice_words int")


def scan_licenses(docs: DataFrame, coverage: float = 0.8, drift: int = 3) -> DataFrame:
    """One row per document: its words, phrase places, and the license notices found in it.

    Returns ``doc_id, n_words, n_base, first_word, last_word, phrase_labels, notices, score``; ``notices`` is an array of
    ``(label, first_word, last_word, coverage)``.  A notice is found where hits on diagonals no more than ``drift``
    apart cover ``coverage`` of its words; ``score`` is the best coverage of any notice, found or not.  Null texts and texts
    without words have none.  Repeated rows are scanned alike.
    """
    rows = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_words("text").alias("w"))
            .select("doc_id", "row", "w.*"))
    base = ("doc_id", "n_words", "n_base", "first_word", "last_word", "phrases")
    grams = F.broadcast(notice_grams(docs.sparkSession))  # a few rows for each notice of the list above
    hits = (rows.select("row", *base, F.posexplode_outer("grams").alias("place", "g"))
            .join(grams, F.col("g") == F.col("gram"), "left")
            .where("notice IS NOT NULL OR place = 0 OR place IS NULL"))  # one row stands for the text itself
    diagonals = (hits.groupBy("row", "notice", (F.col("place") - F.col("notice_place")).alias("diagonal"))
                 .agg(F.first("label").alias("label"), F.first("notice_words").alias("words"), F.collect_set("notice_place").alias("hit"),
                      F.min("place").alias("low"), F.max("place").alias("high"), *[F.first(c).alias(c) for c in base]))
    by_notice = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_notice) > drift, F.lit(True))
    spans = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(by_notice))
             .groupBy("row", "notice", "span")
             .agg(F.first("label").alias("label"), F.first("words").alias("words"), F.min("low").alias("low"), F.max("high").alias("high"),
                  F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"), *[F.first(c).alias(c) for c in base]))
    covered = F.size(F.array_distinct(F.flatten(F.transform("hit", lambda p: F.sequence(p, p + GRAM_WORDS - 1)))))
    spans = spans.withColumn("covered", F.when(F.col("notice").isNotNull(), F.least(F.lit(1.0), covered / F.col("words"))))
    found = F.when(F.col("covered") >= coverage, F.struct(
        "label", F.col("low").alias("first_word"), (F.col("high") + GRAM_WORDS - 1).alias("last_word"), F.col("covered").alias("coverage")))
    labels = F.array(*[F.when(F.col("phrases").bitwiseAND(F.lit(1 << i)) > 0, F.lit(label)) for i, (label, _) in enumerate(PHRASES)])
    return (spans.groupBy("row").agg(*[F.first(c).alias(c) for c in base], F.array_sort(F.collect_list(found)).alias("notices"),
                                     F.coalesce(F.max("covered"), F.lit(0.0)).alias("score"))
            .select(*base[:-1], F.array_sort(F.array_compact(labels)).alias("phrase_labels"), "notices", "score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, from mentions and from notices."""
    found = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    every = F.array_sort(F.array_union("phrase_labels", F.col("notices.label")))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(every, ",").alias("labels"), "score")
