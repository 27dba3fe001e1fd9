"""Data-quality views checked against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

from tillroll.functions.text import MISSING_TOKENS
from tillroll.plans import feed_jobs

FEEDS = {
    "data_csv": ("feed_a_lines", ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
                                  "CustomerID", "Country"]),
    "online_retail_ii": ("feed_b_lines", ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
                                          "Customer_ID", "Country"]),
}
UNIFIED = ["invoice_no", "product_code", "description", "quantity", "invoice_date", "unit_price", "customer_id",
           "country"]
SPACE = re.compile(r"^\s+|\s+$")


def _decimal_ok(text: str, digits: int) -> bool:
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text):
        return False
    try:
        return abs(Decimal(text)) < Decimal(10) ** digits
    except InvalidOperation:
        return False


def _date_ok(text: str, source: str) -> bool:
    layouts = ["%d/%m/%Y %H:%M", "%d/%m/%Y %H:%M:%S", "%Y-%m-%d %H:%M:%S"] if source == "data_csv" \
        else ["%Y-%m-%d %H:%M:%S"]
    patterns = [r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"]
    if not any(re.fullmatch(p, text) for p in patterns):
        return False
    for fmt in layouts:
        try:
            dt.datetime.strptime(text, fmt)
            return True
        except ValueError:
            pass
    return False


def test_feed_quality_profile(spark, sf01):
    want = {}
    for source, (table, headers) in FEEDS.items():
        data = pq.read_table(os.path.join(sf01, f"{table}.parquet")).to_pydict()
        for header, name in zip(headers, UNIFIED):
            values = data[header]
            missing = blank = unparseable = padded = 0
            for v in values:
                if v is None or v in MISSING_TOKENS:
                    missing += 1
                elif v.strip() == "":
                    blank += 1
                else:
                    s = v.strip()
                    bad = (name == "quantity" and not _decimal_ok(s, 10)) or \
                          (name == "unit_price" and not _decimal_ok(s, 14)) or \
                          (name == "invoice_date" and not _date_ok(s, source))
                    unparseable += bad
                if v is not None and v != v.strip():
                    padded += 1
            want[(source, name)] = (len(values), missing, blank, unparseable, padded)
    got = {(r.source_dataset, r.column_name): (r.rows, r.missing, r.blank, r.unparseable, r.padded)
           for r in feed_jobs.feed_quality_profile(spark, sf01).collect()}
    assert got == want


def test_late_arrival_bands(spark, sf01):
    clean = feed_jobs._clean(spark, sf01).select("source_dataset", "invoice_date_utc", "landed_at").collect()
    groups = defaultdict(list)
    for r in clean:
        if r.invoice_date_utc is None:
            continue
        landed = r.landed_at.astimezone(dt.timezone.utc).replace(tzinfo=None) if r.landed_at.tzinfo else r.landed_at
        lag = int((landed - r.invoice_date_utc).total_seconds())
        days = lag // 86400
        band = "same_day" if days < 1 else "1_7_days" if days <= 7 else "8_30_days" if days <= 30 else "over_30_days"
        groups[(r.source_dataset, band)].append(lag)
    want = {k: (len(v), max(v) // 3600) for k, v in groups.items()}
    got = {(r.source_dataset, r.band): (r.lines, r.max_lag_hours)
           for r in feed_jobs.late_arrival_report(spark, sf01).collect()}
    assert got == want


def test_source_overlap(spark, sf01):
    clean = feed_jobs._clean(spark, sf01).collect()
    per = defaultdict(lambda: {"data_csv": [], "online_retail_ii": []})
    for r in clean:
        if r.invoice_no is None or r.product_code is None or r.invoice_date_utc is None:
            continue
        per[(r.invoice_no, r.product_code, r.invoice_date_utc)][r.source_dataset].append(r)

    def values(rows, f):
        return {f(r) for r in rows if f(r) is not None}

    def norm(r):
        return None if r.description is None else SPACE.sub("", r.description).upper()

    want = {}
    for key, by in per.items():
        a, b = by["data_csv"], by["online_retail_ii"]
        if a and b:
            want[key] = (len(a), len(b),
                         values(a, lambda r: r.unit_price) != values(b, lambda r: r.unit_price),
                         values(a, lambda r: r.quantity) != values(b, lambda r: r.quantity),
                         values(a, norm) != values(b, norm))
    got = {(r.invoice_no, r.product_code, r.invoice_date_utc): (r.a_rows, r.b_rows, r.price_differs,
                                                                r.quantity_differs, r.description_differs)
           for r in feed_jobs.source_overlap_report(spark, sf01).collect()}
    assert got == want
