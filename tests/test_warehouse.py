"""Load scenarios, each starting from a warehouse loaded with the golden fixture."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import (DAILY_HEADERS, GOLDEN_DAILY, GOLDEN_HISTORY, GOLDEN_RUN_DATE, HISTORY_HEADERS, feed_frame,
                      rows)
from tillroll.plans import curation, daily

NEXT = GOLDEN_RUN_DATE + dt.timedelta(days=1)
CONTENT = ["invoice_no", "product_code", "quantity", "unit_price", "gross_revenue", "net_revenue",
           "invoice_date_utc", "country", "customer_id", "source_dataset", "process_date"]


def feeds(spark, daily_rows, history_rows):
    return {"data_csv": feed_frame(spark, daily_rows, DAILY_HEADERS, "a.csv"),
            "online_retail_ii": feed_frame(spark, history_rows, HISTORY_HEADERS, "b.csv")}


def load(store, fds, run_date, priority="online_retail_ii", source=None, on_violation="quarantine"):
    staged = curation.stage_curated(curation.curate_feeds(fds, priority),
                                    os.path.join(store.root, f"_staging_{run_date}_{priority}"))
    daily.load_warehouse(store, staged, run_date, source=source, on_violation=on_violation,
                         rejected_at=dt.datetime(2024, 1, 1, 6))


@pytest.fixture
def store(spark):
    s = daily.SeededWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load(s, feeds(spark, GOLDEN_DAILY, GOLDEN_HISTORY), GOLDEN_RUN_DATE)
    return s


def snapshot(store):
    return {t: rows(store.read(t), *[c for c in store.read(t).columns if not c.endswith("_id")
                                     and c not in ("rejected_at",)])
            for t in daily.LOAD_ORDER}


def test_rerun_same_date_is_idempotent(spark, store):
    before = snapshot(store)
    load(store, feeds(spark, GOLDEN_DAILY, GOLDEN_HISTORY), GOLDEN_RUN_DATE)
    assert snapshot(store) == before
    ids = store.read("sales").select("sale_id")
    assert ids.distinct().count() == ids.count() == 5


def test_next_date_moves_rows_and_stores_undated_return_again(spark, store):
    load(store, feeds(spark, GOLDEN_DAILY, GOLDEN_HISTORY), NEXT)
    sales = store.read("sales")
    assert sales.count() == 5
    assert rows(sales.select("process_date").distinct(), "process_date") == [(NEXT,)]
    returns = store.read("returns")
    assert returns.count() == 4
    assert returns.filter(F.col("invoice_no") == "C1011").count() == 2


def test_priority_change_same_date(spark, store):
    load(store, feeds(spark, GOLDEN_DAILY, GOLDEN_HISTORY), GOLDEN_RUN_DATE, priority="data_csv")
    sales = store.read("sales")
    assert sales.count() == 5
    assert rows(sales.filter(F.col("invoice_no") == "1001"), "source_dataset", "gross_revenue") == [
        ("data_csv", Decimal("10.00"))]


def test_priority_change_next_date_keeps_both_sources(spark, store):
    load(store, feeds(spark, GOLDEN_DAILY, GOLDEN_HISTORY), NEXT, priority="data_csv")
    sales = store.read("sales")
    assert sales.count() == 6
    assert rows(sales.filter(F.col("invoice_no") == "1001"), "source_dataset") == [
        ("data_csv",), ("online_retail_ii",)]


def test_empty_batch_changes_nothing(spark, store):
    before = snapshot(store)
    versions = {t: store.version(t) for t in daily.LOAD_ORDER}
    load(store, feeds(spark, [], []), GOLDEN_RUN_DATE)
    assert snapshot(store) == before
    assert {t: store.version(t) for t in daily.LOAD_ORDER} == versions


def test_delete_scoped_to_one_source(spark, store):
    load(store, feeds(spark, [], GOLDEN_HISTORY[1:]), GOLDEN_RUN_DATE, source="online_retail_ii")
    sales = store.read("sales")
    assert rows(sales, "invoice_no", "source_dataset") == [
        ("1002", "data_csv"), ("1004", "data_csv"), ("1006", "data_csv"), ("1012", "online_retail_ii")]


BAD = [
    ("1013", "X1", "red mug", "1", "3/3/2011 9:00", None, "501", "UK"),
    ("1014", "X1", "red mug", "1", "3/3/2011 9:05", "0.001", "501", "UK"),
    ("1015", "X1", "red mug", "0", "3/3/2011 9:10", "5.00", "501", "UK"),
]


def test_unstorable_rows_are_quarantined(spark, store):
    load(store, feeds(spark, GOLDEN_DAILY + BAD, GOLDEN_HISTORY), GOLDEN_RUN_DATE)
    log = store.read("rejected_records")
    assert log.count() == 7
    assert rows(log.filter(F.col("reason").contains(":")), "reason") == [
        ("quantity_returned:positive",), ("unit_price:not_null",), ("unit_price:positive",)]
    assert store.read("sales").count() == 5


def test_unstorable_rows_can_fail_the_load_before_writing(spark, store):
    versions = {t: store.version(t) for t in daily.LOAD_ORDER}
    with pytest.raises(daily.ConstraintViolation):
        load(store, feeds(spark, GOLDEN_DAILY + BAD, GOLDEN_HISTORY), GOLDEN_RUN_DATE, on_violation="fail")
    assert {t: store.version(t) for t in daily.LOAD_ORDER} == versions


def test_restart_after_partial_run_converges(spark):
    fds = feeds(spark, GOLDEN_DAILY, GOLDEN_HISTORY)
    clean = daily.SeededWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    load(clean, fds, GOLDEN_RUN_DATE)
    for stop in ("products", "sales", "returns"):
        s = daily.SeededWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))
        staged = curation.stage_curated(curation.curate_feeds(fds), os.path.join(s.root, "_staging"))
        with pytest.raises(daily.StoppedRun):
            daily.load_warehouse(s, staged, GOLDEN_RUN_DATE, stop_after=(stop,))
        load(s, fds, GOLDEN_RUN_DATE)
        assert snapshot(s) == snapshot(clean), stop
