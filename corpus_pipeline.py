"""From raw documents to a training mix, one written table per stage.

``run(spark, data_dir)`` reads ``documents`` (with ``labels`` and ``benchmark`` beside it), drops toxic texts, keeps
one of each group of near copies, drops texts that contain benchmark questions, blanks out live
credentials, and returns the documents that the mix takes, in the order in which they are served.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, mixing, secrets, similarity, toxicity
from strata.session import checkpoint_root
from strata.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Documents scored below ``threshold``."""
    model = toxicity.learn_from(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model, score="__toxicity").where(f"__toxicity < {threshold}").drop("__toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return similarity.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark item, reworded or not."""
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential that looks live."""
    return secrets.redact_secrets(secrets.scan_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with the words taken from each."""
    return mixing.mixed_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages; each result is written to the shared checkpoint folder and read again by the next stage."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
