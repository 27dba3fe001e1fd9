"""Costly steps are done once per job: feeds are cleaned and deduplicated once, and streams keep little state."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fixtures import golden_feeds
from tillroll.operators import cleaning, warehouse
from tillroll.plans import curation, daily, feed_jobs, warehouse_jobs
from tillroll.schemas import SALES_TABLE
from tillroll.session import written
from tillroll.sources.feeds import file_mark
from tillroll.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def fixed_plans(spark):
    """Plans as they are run, not as they are before the first stage."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_sales_and_returns_share_one_deduplication(spark, sf001, fixed_plans):
    for job in (feed_jobs.conform_to_table, feed_jobs.dedup_keep_last):
        assert "ReusedExchange" in plan(job(spark, sf001)), job.__name__


def test_upsert_reads_its_batch_from_files(spark, sf001):
    files = warehouse_jobs.upsert_facts(spark, sf001).inputFiles()
    assert any("sales-batch" in file for file in files) and not any("feed_" in file for file in files)


def test_overlap_shuffles_each_line_once(spark, sf001, fixed_plans):
    text = plan(feed_jobs.source_overlap_report(spark, sf001))
    assert text.count("Exchange hashpartitioning(invoice_no") == 1


def test_lines_for_single_line_jobs_carry_no_landing_time(spark, sf001, fixed_plans):
    for job in (feed_jobs.gross_revenue, feed_jobs.split_sales):
        assert "landed_at" not in plan(job(spark, sf001)), job.__name__


def test_cleaning_compiles_to_java(spark, sf001, fixed_plans):
    text = plan(feed_jobs.clean_lines(spark, sf001))
    assert "invoice_date_utc" in text and "lambda" not in text


def test_jobs_shuffle_only_what_they_ask_for(spark, sf001, fixed_plans):
    for job, unused in ((feed_jobs.gross_revenue, ("Description", "CustomerID", "Country")), (feed_jobs.dedup_keep_last, ("Description",))):
        text = plan(job(spark, sf001))
        assert not any(name in text for name in unused) and "file_path" not in text, job.__name__


def test_short_file_marks_keep_the_order_of_files(spark, sf001):
    folder = f"{tempfile.mkdtemp(prefix='feed-')}/feed"
    feed = spark.read.parquet(os.path.join(sf001, "feed_a_lines.parquet")).limit(5)
    feed.repartition(3).write.parquet(folder)
    landed = spark.read.parquet(folder)
    rows = landed.select(file_mark(landed.inputFiles()), "_metadata.file_path").distinct().collect()
    assert len(rows) > 1 and all(len(mark) < 8 for mark, _ in rows)
    assert [path for _, path in sorted(rows)] == sorted({path for _, path in rows})


def test_loads_read_their_batch_from_files(spark):
    sales = curation.curate(cleaning.clean_lines(golden_feeds(spark))).sales
    load = daily.load_facts(spark.createDataFrame([], SALES_TABLE.schema), sales, SALES_TABLE, dt.date(2023, 3, 1))
    assert load.changed and any("sales-batch" in file for file in load.table.inputFiles())


def test_curation_shuffles_each_line_once(spark, sf001, fixed_plans):
    lines = curation.curate_feeds(feed_jobs.raw_feeds(spark, sf001)).lines
    shuffles = [x for x in plan(lines).splitlines() if "Exchange hashpartitioning" in x and "src_row" not in x.split("),")[0]]
    assert len(shuffles) == 1 and "_place" in shuffles[0]
    assert "_place" not in lines.columns


def test_larger_feeds_are_deduplicated_in_more_parts_and_sorted_once(spark, sf001, fixed_plans, monkeypatch):
    rows = sorted(map(str, feed_jobs.split_sales(spark, sf001).collect()))
    monkeypatch.setattr(feed_jobs, "FEED_PART", 10_000, raising=False)
    sales = feed_jobs.split_sales(spark, sf001)
    assert sales.rdd.getNumPartitions() > 4 and plan(sales).count("Sort [") == 1
    assert sorted(map(str, sales.collect())) == rows


def test_loads_keep_the_last_row_of_a_shared_key(spark):
    at = dt.datetime(2022, 12, 1)
    rows = [("1", "A", at, None, 1, 5), ("1", "A", at, None, 3, 7), ("1", "A", at, "x", 2, 6), ("2", "A", at, "x", 4, 8)]  # made up for the test
    batch = spark.createDataFrame(rows, "invoice_no string, product_code string, invoice_date_utc timestamp_ntz, source_dataset string, src_row int, quantity int")
    kept = daily.last_per_key(batch)
    assert sorted(r.quantity for r in kept.collect()) == [6, 7, 8]
    assert any("shared-keys" in file for file in kept.inputFiles())


def test_stored_tables_are_well_compressed(spark):
    files = written(spark.range(9), "numbers").inputFiles()
    assert files and all(".zstd." in file for file in files)


def test_a_large_batch_meets_the_table_in_one_join(spark, sf001, fixed_plans):
    stored = spark.read.parquet(os.path.join(sf001, "fact_sales.parquet"))
    target = stored.where("sale_id % 3 > 0").withColumn("country", F.when(F.col("sale_id") % 2 == 0, F.col("country")))
    batch = stored.where("sale_id % 3 < 2").drop("sale_id", "customer_id").withColumn("quantity", F.col("quantity") + 1)
    known = [r.sale_id for r in target.collect()]
    both = [warehouse.upsert_facts(target, batch, SALES_TABLE, large=large) for large in (False, True)]
    few, many = [sorted((tuple(r)[1:], r.sale_id if r.sale_id in known else None) for r in x.collect()) for x in both]
    assert few == many and len({r.sale_id for r in both[1].collect()}) == len(many)
    assert [plan(x).count("Join") > 1 for x in both] == [True, False]
