"""Reports that stack sales and returns and group once, against brute force
over hand-built rows with NULL codes, NULL countries, NULL values and
products that only have returns."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from tillroll.operators import analytics, reports

D1 = dt.datetime(2024, 1, 5, 10, 0)
D2 = dt.datetime(2024, 1, 6, 23, 59)

SALES = [  # product_code, country, quantity, gross_revenue, invoice_date_utc
    ("A", "UK", 2, Decimal("10.00"), D1),
    ("A", "UK", 1, Decimal("5.00"), D1),
    ("A", None, 3, None, D2),
    ("B", "FR", 1, Decimal("7.50"), D2),
    (None, "FR", 4, Decimal("2.00"), D1),
]
RETURNS = [  # product_code, country, return_value, invoice_date_utc
    ("A", "UK", Decimal("5.00"), D1),
    ("A", None, None, D2),
    ("C", "DE", Decimal("3.00"), D1),  # returned, never sold
    (None, "FR", Decimal("1.00"), D1),  # no code: belongs to no product
]


def frames(spark):
    s = spark.createDataFrame(SALES, "product_code string, country string, quantity int, "
                                     "gross_revenue decimal(14,2), invoice_date_utc timestamp_ntz")
    r = spark.createDataFrame(RETURNS, "product_code string, country string, return_value decimal(14,2), "
                                       "invoice_date_utc timestamp_ntz")
    return s, r


def total(values):
    vals = [v for v in values if v is not None]
    return sum(vals, Decimal(0)) if vals else None


def test_product_sales_returns_brute_force(spark):
    s, r = frames(spark)
    got = {row.product_code: tuple(row)[1:] for row in reports.product_sales_returns(s, r).collect()}
    want = {}
    for code in {row[0] for row in SALES}:
        sold = [row for row in SALES if row[0] == code]
        back = [row for row in RETURNS if code is not None and row[0] == code]
        want[code] = (len(sold), len(back), total(x[3] for x in sold), total(x[2] for x in back) or Decimal(0))
    assert got == want


def test_daily_product_revenue_brute_force(spark):
    s, r = frames(spark)
    got = {(row.product_code, row.day): tuple(row)[2:] for row in analytics.daily_product_revenue(s, r).collect()}
    acc = defaultdict(lambda: [0, 0, [], []])
    for code, _, qty, gross, ts in SALES:
        a = acc[(code, ts.date())]
        a[0] += 1
        a[1] += qty
        a[2].append(gross)
    for code, _, value, ts in RETURNS:
        acc[(code, ts.date())][3].append(value)
    want = {}
    for k, (lines, units, gross, back) in acc.items():
        g, v = total(gross) or Decimal(0), total(back) or Decimal(0)
        want[k] = (lines, units, g, v, g - v)
    assert got == want


def test_return_rate_by_country_brute_force(spark):
    s, r = frames(spark)
    got = {row.country: tuple(row)[1:] for row in analytics.return_rate_by_country(s, r).collect()}
    want = {}
    for c in {row[1] for row in SALES} | {row[1] for row in RETURNS}:
        g = total(row[3] for row in SALES if row[1] == c) or Decimal(0)
        v = total(row[2] for row in RETURNS if row[1] == c) or Decimal(0)
        rate = (v / g).quantize(Decimal("0.0001")) if g else None
        want[c] = (g, v, rate)
    assert got == want


def test_product_price_history_orders_prices_by_first_sighting(spark):
    t = [dt.datetime(2024, 1, d, 9, 0) for d in range(1, 6)]
    rows = [  # product_code, unit_price, quantity, invoice_date_utc
        ("A", Decimal("2.50"), 1, t[2]),
        ("A", Decimal("1.95"), 2, t[0]),
        ("A", Decimal("2.10"), 3, t[0]),  # same first sighting as 1.95: the lower price comes first
        ("A", Decimal("1.95"), 4, t[4]),
        ("A", None, 5, t[1]),
        ("B", Decimal("9.99"), 1, t[3]),
        ("B", Decimal("9.99"), 1, t[3]),  # repeated line
    ]
    df = spark.createDataFrame(rows, "product_code string, unit_price decimal(12,2), quantity int, "
                                     "invoice_date_utc timestamp_ntz")

    def order(r):
        return r[0], r[1] is None, r[1] or 0

    got = sorted((tuple(r) for r in analytics.product_price_history(df).collect()), key=order)
    groups = defaultdict(list)
    for code, price, qty, ts in rows:
        groups[(code, price)].append((qty, ts))
    per = {k: (min(ts for _, ts in v), max(ts for _, ts in v), len(v), sum(q for q, _ in v))
           for k, v in groups.items()}
    want = []
    for code in {c for c, _ in per}:
        prices = sorted((p for c, p in per if c == code),
                        key=lambda p: (per[(code, p)][0], p is None, p if p is not None else 0))
        for seq, p in enumerate(prices, start=1):
            want.append((code, p, *per[(code, p)], seq))
    assert got == sorted(want, key=order)
