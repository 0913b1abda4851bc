"""Stores and deliveries: nothing is lost, and stored tables join in place."""

from __future__ import annotations

import os

from strata.plans.orders import order_line_store_job
from strata.sources.deliveries import load_deliveries


def test_stored_tables_join_without_a_shuffle(spark, small_dir):
    first = order_line_store_job(spark, small_dir)
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    rows = sorted(map(tuple, first.collect()))
    assert rows == sorted(map(tuple, order_line_store_job(spark, small_dir).collect()))


def test_files_with_other_columns_and_damaged_ones(spark, tmp_folder):
    folder, store = os.path.join(tmp_folder, "in"), os.path.join(tmp_folder, "store")

    def deliver(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))

    deliver("day=1", [("a", 1), ("b", None)], "x string, n int")
    deliver("day=2", [("c", "", "more")], "x string, y string, z string")
    deliver("day=2", [], "x string")  # an empty file isn't damaged
    deliver("day=3", [(f"row {i}" * 5, i) for i in range(50_000)], "x string, n int")
    part = next(os.path.join(folder, "day=3", f) for f in os.listdir(os.path.join(folder, "day=3")) if f.endswith(".parquet"))
    with open(part, "r+b") as file:  # damaged on purpose: the end is whole, the data isn't
        file.seek(200)
        file.write(b"\xff" * 5000)
    for crc in (os.path.join(folder, "day=3", f) for f in os.listdir(os.path.join(folder, "day=3")) if f.endswith(".crc")):
        os.remove(crc)
    with open(os.path.join(folder, "day=1", "broken.parquet"), "w") as file:
        file.write("damaged on purpose")
    rows, rejects = load_deliveries(spark, folder, store, ["x", "y", "n", "new"])
    assert sorted(map(tuple, rows.collect()), key=str) == [("1", "a", None, 1, None), ("1", "b", None, None, None), ("2", "c", "", None, None)]
    assert sorted((r.delivery, os.path.basename(r.file)) for r in rejects.collect()) == [("1", "broken.parquet"), ("3", os.path.basename(part))]
