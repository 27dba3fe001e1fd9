"""The fate of each line of a small run, worked out by hand, and a table that lost a row."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from fixtures import DAILY_HEADERS, GOLDEN_DAILY, GOLDEN_HISTORY, GOLDEN_RUN_DATE, HISTORY_HEADERS, feed_frame, rows
from tillroll.plans import curation, daily, reconcile, warehouse_jobs

# Made up: a repeated line, a return of nothing, a sale without a price and one without an invoice number.
MORE = [
    GOLDEN_DAILY[1],
    ("1015", "X1", "red mug", "0", "3/3/2011 9:10", "5.00", "501", "UK"),
    ("1016", "X1", "red mug", "1", "3/3/2011 9:10", None, "501", "UK"),
    (None, "X1", "red mug", "1", "3/3/2011 9:15", "5.00", "501", "UK"),
    # An undated return and one at midnight of the run date get the same storage key.
    ("C1011", "X1", "red mug", "-1", "1/1/2024 0:00", "5.00", "501", "UK"),
]


def test_every_line_has_one_fate(spark):
    feeds = {"data_csv": feed_frame(spark, GOLDEN_DAILY + MORE, DAILY_HEADERS, "a.csv"),
             "online_retail_ii": feed_frame(spark, GOLDEN_HISTORY, HISTORY_HEADERS, "b.csv")}
    store = daily.SeededWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    staged = curation.stage_curated(curation.curate_feeds(feeds), f"{store.root}/_staging")
    daily.load_warehouse(store, staged, GOLDEN_RUN_DATE)
    delivered = spark.createDataFrame([("data_csv",)] * 16 + [("online_retail_ii",)] * 2, "source_dataset string")
    found = reconcile.reconcile(store, delivered, staged, GOLDEN_RUN_DATE)
    # Duplicates: 1001 (the history feed has it too), the repeated line, and one of the two returns of C1011.
    assert rows(found, "source_dataset", "fate", "lines") == [
        ("data_csv", "duplicate", 3), ("data_csv", "rejected", 7), ("data_csv", "return", 3), ("data_csv", "sale", 3), ("online_retail_ii", "sale", 2)]

    store.publish("sales", store.read("sales").where("invoice_no <> '1012'"))
    with pytest.raises(reconcile.UnreconciledRun, match="online_retail_ii sale: 2 lines, 1 stored"):
        reconcile.reconcile(store, delivered, staged, GOLDEN_RUN_DATE)


def test_lines_add_up_to_the_feeds(spark, odd):
    found = warehouse_jobs.reconcile_run(spark, odd).groupBy("source_dataset").agg(F.sum("lines").alias("n"))
    sizes = [(source, spark.read.parquet(f"{odd}/{feed}.parquet").count()) for source, feed in (("data_csv", "feed_a_lines"), ("online_retail_ii", "feed_b_lines"))]
    assert rows(found, "source_dataset", "n") == sizes
