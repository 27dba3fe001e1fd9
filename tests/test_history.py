"""Loading a period, restating stored values, catalog versions and SQL over the warehouse."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from compare import assert_same, duck, duck_rows, spark_rows
from fixtures import DAILY_HEADERS, GOLDEN_DAILY, GOLDEN_HISTORY, HISTORY_HEADERS, feed_frame, rows
from tillroll.operators import catalog
from tillroll.plans import adhoc, curation, daily, history, warehouse_jobs
from tillroll.schemas import PRODUCT_ATTRIBUTES, PRODUCTS

FIRST = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
CONTENT = {
    "sales": ["invoice_no", "product_code", "gross_revenue", "net_revenue", "source_dataset", "process_date"],
    "returns": ["invoice_no", "product_code", "return_value", "invoice_date_utc", "process_date"],
    "rejected_records": ["reason", "raw_payload", "process_date"],
    "products": ["product_code", *PRODUCT_ATTRIBUTES],
}


def new_store(spark):
    return daily.SeededWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))


@pytest.fixture(scope="module")
def staged(spark):
    """The golden lines, one or two of them landing each day."""
    days = lambda n: [FIRST + dt.timedelta(days=i // 2) for i in range(n)]
    feeds = {"data_csv": feed_frame(spark, GOLDEN_DAILY, DAILY_HEADERS, "a.csv", days(11)),
             "online_retail_ii": feed_frame(spark, GOLDEN_HISTORY, HISTORY_HEADERS, "b.csv", days(2))}
    return curation.stage_curated(curation.curate_feeds(feeds), tempfile.mkdtemp(prefix="stage-"))


def snapshot(store):
    return {name: rows(store.read(name), *columns) for name, columns in CONTENT.items()}


def test_a_period_in_parts_and_again_equals_all_at_once(spark, staged):
    whole, parts = new_store(spark), new_store(spark)
    history.backfill(whole, staged)
    days = {r.invoice_no: r.process_date.day for r in whole.read("sales").collect()}
    # 1001 comes from the history feed, of which both lines landed on the first day.
    assert days == {"1001": 1, "1012": 1, "1002": 1, "1004": 2, "1006": 3}
    undated = whole.read("returns").where("invoice_no = 'C1011'").first()
    assert undated.process_date == dt.date(2024, 1, 6) and undated.invoice_date_utc == dt.datetime(2024, 1, 6)
    assert whole.read("rejected_records").count() == 4
    history.backfill(parts, staged, first=dt.date(2024, 1, 3))
    history.backfill(parts, staged, last=dt.date(2024, 1, 2))
    assert snapshot(parts) == snapshot(whole)
    ids = rows(parts.read("sales"), "invoice_no", "sale_id")
    history.backfill(parts, staged, dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    assert snapshot(parts) == snapshot(whole) and len({i for _, i in ids}) == 5


def test_restated_values_equal_plain_sql(spark, sf001):
    got = warehouse_jobs.restate_history(spark, sf001)
    assert_same(spark_rows(got), duck_rows(duck(sf001), history.RESTATE_HISTORY_SQL))
    assert got.where("not (stored_net_revenue <=> net_revenue)").count() > 0


def test_restating_again_writes_nothing_and_only_changed_months_are_written(spark, sf001):
    store = warehouse_jobs._seeded(spark, sf001)
    history.restate(store)
    versions = store.version("sales"), store.version("returns")
    again = history.restate(store)
    assert again.where("not (stored_net_revenue <=> net_revenue)").count() == 0
    assert (store.version("sales"), store.version("returns")) == versions == (1, 1)
    assert store.read("returns").where("return_value is null").count() == 0
    # One stored value gone wrong: only its month is written again.
    sales, before = store.facts["sales"], store.facts["sales"].months()
    month = min(before)
    wrong = sales.read({month})
    least = wrong.agg(F.min("sale_id")).first()[0]
    sales.publish(wrong.withColumn("net_revenue", F.when(F.col("sale_id") == least, F.col("net_revenue") + 1).otherwise(F.col("net_revenue"))), {month})
    assert history.restate(store).where("not (stored_net_revenue <=> net_revenue)").count() == 1
    after = sales.months()
    assert {m for m in after if after[m] != before[m]} == {month}


def test_product_versions(spark):
    product = lambda code, name, category=None: (code, name, category, None, True, "manual")
    frame = lambda *lines: spark.createDataFrame([product(*x) for x in lines], PRODUCTS)
    stored = frame(("A", "lamp"), ("B", "mug", "KITCHEN"), ("C", None))
    d1, d2, d3 = (dt.date(2023, 3, d) for d in (1, 2, 3))
    runs = [(d1, frame(("B", "mug"), ("C", None), ("D", "bowl"))), (d2, frame(("B", "MUG"), ("D", "bowl"))), (d3, frame(("B", "MUG")))]
    found, open_rows = catalog.catalog_history(stored), stored
    for day, batch in runs:
        found, open_rows = catalog.continue_history(found, batch, day), catalog.upsert_catalog(open_rows, batch)
        current = rows(found.where("valid_to is null"), *CONTENT["products"])
        assert current == rows(open_rows, *CONTENT["products"])
        assert rows(catalog.continue_history(found, batch, day), *found.columns) == rows(found, *found.columns)
    name = ("product_code", "version", "canonical_name", "category", "valid_from", "valid_to")
    assert rows(found, *name) == [
        ("A", 1, "lamp", None, None, None), ("B", 1, "mug", "KITCHEN", None, d1), ("B", 2, "mug", None, d1, d2), ("B", 3, "MUG", None, d2, None),
        ("C", 1, None, None, None, None), ("D", 1, "bowl", None, d1, None)]
    # A corrected rerun of a date overwrites what that date started.
    fixed = catalog.continue_history(found, frame(("B", "jug")), d2).where("product_code = 'B'")
    assert rows(fixed, *name)[2] == ("B", 3, "jug", None, d2, None)


def test_statements_see_the_newest_tables_and_change_none(spark, staged):
    store = new_store(spark)
    history.backfill(store, staged, last=dt.date(2024, 1, 1))
    count = "SELECT count(*) AS n FROM sales -- all of them"
    assert adhoc.query(store, count).first().n == 3
    history.backfill(store, staged)
    assert adhoc.query(store, count + "\n;").first().n == 5
    joined = "WITH x AS (SELECT * FROM sales JOIN products USING (product_code)) SELECT canonical_name, sum(quantity) q FROM x GROUP BY 1 ORDER BY q"
    assert adhoc.query(store, joined).count() == 2
    for name in ("returns", "rejected_records"):
        assert adhoc.query(store, f"SELECT * FROM {name}").count() == store.read(name).count()
    day = {r.process_date.day: (r.sales, r.returns, r.rejected, r.uncatalogued_sales) for r in adhoc.query(store).collect()}
    assert {k: sum(v[i] for v in day.values()) for i, k in enumerate(("sales", "returns", "rejected"))} == {"sales": 5, "returns": 3, "rejected": 4}
    assert sum(v[3] for v in day.values()) == 1  # the product that never had a description
    with pytest.raises((ParseException, AnalysisException)):
        adhoc.query(store, "DROP TABLE sales")
    assert not spark.catalog.tableExists("sales")
