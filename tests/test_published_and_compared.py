"""Published reports are made once per input; copies, late rows and comparisons of models by hand-worked rows."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata.plans import quakes
from strata.plans.common import published_reports
from strata.sources.collections import read_collection, write_collection


def test_reports_are_published_once_for_the_same_files(spark, tmp_folder):
    runs = []

    def publish_sum(session, data_dir, store):
        runs.append(store)
        write_collection(session.read.parquet(f"{data_dir}/numbers.parquet").selectExpr("sum(id) AS total"), store, "total")
        if len(runs) == 1:
            raise RuntimeError("interrupted")

    def total():
        return read_collection(spark, published_reports(spark, tmp_folder, publish_sum, "numbers"), "total").first().total

    spark.range(5).write.parquet(f"{tmp_folder}/numbers.parquet")
    with pytest.raises(RuntimeError):
        total()
    assert total() == 10 and total() == 10 and len(runs) == 2
    spark.range(3).write.mode("overwrite").parquet(f"{tmp_folder}/numbers.parquet")
    assert total() == 3 and len(runs) == 3


def test_copies_in_four_formats(spark, odd_dir, tmp_folder):
    source = quakes.load_clean_quakes(spark, odd_dir)
    copy = quakes.quake_format_conversion(source, tmp_folder)
    quakes.check_same_rows(source.select(*copy.columns), {"json": copy})
    assert all(spark.read.format(f).load(f"{tmp_folder}/{f}").count() == source.count() for f in ("parquet", "orc", "json"))
    with pytest.raises(ValueError, match="short"):
        quakes.check_same_rows(copy, {"short": copy.limit(3), "same": copy})


def made_up_quakes(spark, centres, each, seed):
    rng = random.Random(seed)
    rows = [(f"{seed}-{i}-{j}", x + rng.uniform(-1, 1), y + rng.uniform(-1, 1), depth := rng.uniform(0, 300), 2 + depth / 100)
            for i, (x, y) in enumerate(centres) for j in range(each)]
    return spark.createDataFrame(rows, "id string, latitude double, longitude double, depth double, magnitude double").selectExpr(
        "*", "'01/01/2000' AS date", "'earthquake' AS type", "'mw' AS magnitude_type", "2000 AS year")
