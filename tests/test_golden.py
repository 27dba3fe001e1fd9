"""The golden fixture end to end: curation, loading into an empty warehouse, reports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN_RUN_DATE, golden_feeds, rows
from tillroll.operators import catalog, reports
from tillroll.plans import curation, daily

D = Decimal


@pytest.fixture(scope="module")
def curated(spark):
    return curation.curate_feeds(golden_feeds(spark))


@pytest.fixture(scope="module")
def loaded(spark, curated):
    root = tempfile.mkdtemp(prefix="golden-wh-")
    store = daily.SeededWarehouse(spark, root)
    staged = curation.stage_curated(curated, os.path.join(root, "_staging"))
    daily.load_warehouse(store, staged, GOLDEN_RUN_DATE, rejected_at=dt.datetime(2024, 1, 1, 6))
    return store


def test_outcomes(curated):
    lines = curated.lines
    assert lines.count() == 12
    counts = dict(rows(lines.groupBy("outcome").count(), "outcome", "count"))
    assert counts == {"sale": 5, "return": 3, "rejected": 4}


def test_sales_and_nets(curated):
    got = rows(curated.sales, "invoice_no", "source_dataset", "product_code", "invoice_date_utc", "customer_id",
               "gross_revenue", "net_revenue")
    assert got == [
        ("1001", "online_retail_ii", "X1", dt.datetime(2011, 1, 10, 10, 0), "501", D("12"), D("7")),
        ("1002", "data_csv", "X1", dt.datetime(2011, 1, 10, 11, 0), "UNKNOWN", D("15"), D("10")),
        ("1004", "data_csv", "Y2", dt.datetime(2011, 6, 30, 23, 30), "UNKNOWN", D("20"), D("20")),
        ("1006", "data_csv", "Z3", dt.datetime(2011, 2, 2, 9, 0), "503", D("10"), D("10")),
        ("1012", "online_retail_ii", "X1", dt.datetime(2011, 2, 2, 9, 0), "503", D("3"), D("3")),
    ]


def test_prorated_nets(spark):
    lines = curation.curate_feeds(golden_feeds(spark), allocation="prorated").sales
    got = {r.invoice_no: r.net_revenue.quantize(D("0.01")) for r in lines.collect()}
    assert got == {"1001": D("9.78"), "1002": D("12.22"), "1012": D("3.00"), "1006": D("10.00"),
                   "1004": D("20.00")}


def test_rejects(curated):
    got = rows(curated.rejects, "invoice_no", "reason")
    assert got == [
        ("1007", "fecha invalida o no convertible a UTC"),
        ("1008", "unit_price <= 0 en venta"),
        ("1009", "product_code vacio"),
        ("1010", "quantity invalida"),
    ]


def test_products(curated):
    assert rows(curated.products, "product_code", "canonical_description") == [
        ("X1", "RED MUG"), ("Y2", "DESK LAMP")
    ]


def test_returns_loaded_with_patched_date(loaded):
    got = rows(loaded.read("returns"), "invoice_no", "product_code", "invoice_date_utc", "quantity_returned",
               "return_value")
    assert got == [
        ("C1003", "X1", dt.datetime(2011, 1, 10, 12, 0), 1, D("5.00")),
        ("C1005", "Y2", dt.datetime(2011, 7, 1, 8, 0), 1, D("20.00")),
        ("C1011", "X1", dt.datetime(2024, 1, 1, 0, 0), 2, D("10.00")),
    ]


def test_reject_log(loaded):
    log = loaded.read("rejected_records")
    assert log.count() == 4
    assert log.select("rejected_id").distinct().count() == 4
    payload = log.filter(F.col("reason") == "product_code vacio").first().raw_payload
    assert '"product_code":""' in payload and '"description":null' in payload


def test_catalog_defaults(loaded):
    got = rows(loaded.read("products"), "product_code", "canonical_name", "category", "is_active", "source")
    assert got == [("X1", "RED MUG", "SIN_CATEGORIA", True, "derived_from_transactions"),
                   ("Y2", "DESK LAMP", "SIN_CATEGORIA", True, "derived_from_transactions")]


def test_reports(loaded):
    s, r, p = loaded.read("sales"), loaded.read("returns"), loaded.read("products")
    assert rows(reports.monthly_net_revenue(s), "mes", "ventas_netas") == [
        (dt.datetime(2011, 1, 1), D("17.00")), (dt.datetime(2011, 2, 1), D("13.00")),
        (dt.datetime(2011, 6, 1), D("20.00")),
    ]
    assert rows(reports.category_revenue_returns(s, r, p), "category", "revenue_bruto", "valor_devuelto",
                "pct_devolucion") == [(None, D("10.00"), D("0.00"), D("0.00")),
                                      ("SIN_CATEGORIA", D("80.00"), D("65.00"), D("81.25"))]
    assert rows(reports.category_revenue_returns(s, r, p, fanout=False), "category", "revenue_bruto",
                "valor_devuelto", "pct_devolucion") == [(None, D("10.00"), D("0.00"), D("0.00")),
                                                        ("SIN_CATEGORIA", D("50.00"), D("35.00"), D("70.00"))]
    assert [tuple(x) for x in reports.top_products_net_revenue(s).collect()] == [
        ("X1", D("20.00")), ("Y2", D("20.00")), ("Z3", D("10.00"))]
    assert [tuple(x) for x in reports.top_products_return_rate(s, r).collect()] == [
        ("Y2", D("20.00"), D("20.00"), D("1.0000")), ("X1", D("60.00"), D("45.00"), D("0.7500")),
        ("Z3", D("10.00"), D("0.00"), D("0.0000"))]
    assert [tuple(x) for x in reports.top_products_return_rate(s, r, fanout=False).collect()] == [
        ("Y2", D("20.00"), D("20.00"), D("1.0000")), ("X1", D("30.00"), D("15.00"), D("0.5000")),
        ("Z3", D("10.00"), D("0.00"), D("0.0000"))]
    assert rows(reports.country_ticket(s), "country", "num_transacciones", "ticket_promedio") == [
        ("France", 1, D("20.00")), ("Spain", 2, D("6.50")), ("UK", 2, D("13.50"))]
    assert rows(reports.customer_segments(s), "segmento", "num_transacciones", "ticket_promedio",
                "revenue_total") == [("identificado", 3, D("8.33"), D("25.00")),
                                     ("sin_identificar", 2, D("17.50"), D("35.00"))]
    assert reports.distinct_product_count(s).first()[0] == 3


def test_description_variants(spark):
    from tillroll.operators.cleaning import clean_lines

    got = rows(catalog.description_variants(clean_lines(golden_feeds(spark))), "product_code", "raw_variants",
               "normalized_variants")
    assert got == [("X1", 4, 2), ("Y2", 2, 2)]
