"""Pair counts against a plain count, netting of very large amounts, and loads that publish what they return."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from tillroll.operators import analytics, revenue, warehouse
from tillroll.plans import warehouse_jobs


def test_pairs_equal_a_plain_count(spark, sf01):
    sales = spark.read.parquet(os.path.join(sf01, "fact_sales.parquet"))
    baskets = {}
    for r in sales.select("invoice_no", "source_dataset", "product_code").collect():
        if r.product_code is not None:
            baskets.setdefault((r.invoice_no, r.source_dataset), set()).add(r.product_code)
    counts = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    want = {pair: n for pair, n in counts.items() if n >= 20}
    got = analytics.product_pair_support(sales, 20).collect()
    assert want and {(r.product_a, r.product_b): r.invoices for r in got} == want
    assert all(abs(r.support - r.invoices / len(baskets)) < 1e-12 for r in got)


def test_prorated_netting_of_a_huge_line(spark):
    # Made-up amounts: one product-day with an absurd price, one with ordinary ones.
    day = dt.date(2021, 5, 4)
    money = "decimal(38,12)"
    sales = spark.createDataFrame(
        [("A", day, "90000000000000000000"), ("A", day, "10000000000000000000"), ("B", day, "30"), ("B", day, "10"), ("C", day, "5")],
        "product_code string, process_day date, g string",
    ).select("product_code", "process_day", F.col("g").cast(money).alias("gross_revenue"))
    returns = spark.createDataFrame([("A", day, "1000"), ("B", day, "8")], "product_code string, process_day date, r string")
    returns = returns.select("product_code", "process_day", F.col("r").cast(money).alias("return_value"))
    rows = revenue.net_revenue_prorated(sales, revenue.return_totals(returns)).collect()
    got = sorted((r.product_code, r.net_revenue) for r in rows)
    assert got == [
        ("A", Decimal("9999999999999999900")),
        ("A", Decimal("89999999999999999100")),
        ("B", Decimal(8)),
        ("B", Decimal(24)),
        ("C", Decimal(5)),
    ]


def test_clustered_layout_splits_one_dominant_group(spark):
    sales = spark.range(20_000).select(
        F.col("id").alias("sale_id"),
        F.lit("P").alias("product_code"),
        F.lit("France").alias("country"),
        F.expr("timestamp_ntz'2021-05-04 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 86400)").alias("invoice_date_utc"),
    )
    laid_out = warehouse.clustered_layout(sales, partitions=4)
    sizes = [r["count"] for r in laid_out.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 10_000


def test_published_log_holds_every_reason_with_a_line_it_applies_to(spark, odd):
    log = warehouse_jobs.rejected_log(spark, odd)
    assert log.inputFiles()
    number = lambda line, name: None if line[name] is None else Decimal(str(line[name]))
    applies = {
        revenue.REASON_PRICE: lambda x: number(x, "quantity") > 0 and number(x, "unit_price") <= 0,
        revenue.REASON_DATE: lambda x: number(x, "quantity") > 0 and x["invoice_date_utc"] is None,
        revenue.REASON_CODE: lambda x: number(x, "quantity") > 0 and not (x["product_code"] or "").strip(),
        revenue.REASON_QUANTITY: lambda x: x["quantity"] is None,
        "unit_price:not_null": lambda x: number(x, "quantity") > 0 and x["unit_price"] is None,
        "unit_price:positive": lambda x: 0 < number(x, "unit_price") < Decimal("0.005"),
        "invoice_no:not_null": lambda x: x["invoice_no"] is None,
        "product_code:not_null": lambda x: x["product_code"] is None,
        "quantity_returned:positive": lambda x: number(x, "quantity") == 0,
    }
    rows = log.collect()
    assert {r.reason for r in rows} >= {revenue.REASON_PRICE, revenue.REASON_DATE, revenue.REASON_QUANTITY}
    for r in rows:
        assert applies[r.reason](json.loads(r.raw_payload)), (r.reason, r.raw_payload)
