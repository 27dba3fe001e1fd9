"""Demand forecasts: the error on loaded sales, what they may depend on, and odd tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tillroll.operators import demand
from tillroll.plans import warehouse_jobs

SCHEMA = "product_code string, invoice_date_utc timestamp_ntz, quantity int"
FIRST = dt.datetime(2022, 6, 1)


def sold(*rows):
    return [(code, FIRST + dt.timedelta(days=days), units) for code, days, units in rows]


def test_error_on_loaded_sales(spark, sf01, odd):
    for folder in (sf01, odd):
        sales = warehouse_jobs.load_warehouse(spark, folder)
        got = {r.product_code: r for r in demand.forecast_demand(sales).collect()}
        units = sales.groupBy("product_code", F.to_date("invoice_date_utc").alias("day")).agg(F.sum("quantity").alias("n")).collect()
        first = max(r.day for r in units) - dt.timedelta(days=27)
        assert set(got) == {r.product_code for r in units if r.day < first}
        actual, year = dict.fromkeys(got, 0), dict.fromkeys(got, 0)
        for r in units:
            if r.product_code in got and r.day >= first:
                actual[r.product_code] += r.n
            elif r.product_code in got and (first - r.day).days <= 364:
                year[r.product_code] += r.n
        assert {c: r.actual_units for c, r in got.items()} == actual
        assert all(r.forecast_units >= 0 for r in got.values())
        assert sum(abs(r.forecast_units - r.actual_units) for r in got.values()) <= 0.9 * sum(abs(year[c] / 13 - actual[c]) for c in got)
        assert 0.5 <= sum(r.forecast_units for r in got.values()) / sum(actual.values()) <= 2


def test_later_sales_and_order_do_not_matter(spark):
    r = np.random.default_rng(3)
    rows = sold(*((str(r.integers(9)), int(r.integers(-900, 0)), int(r.integers(1, 50))) for _ in range(900)))
    later = sold(("1", 0, 7), ("1", 27, 5), ("1", 28, 100), ("new", 3, 4))
    before = demand.forecast_demand(spark.createDataFrame(rows, SCHEMA), FIRST.date()).collect()
    after = demand.forecast_demand(spark.createDataFrame(later + rows[::-1], SCHEMA).repartition(5), FIRST.date()).collect()
    assert {x.product_code: x.forecast_units for x in before} == {x.product_code: x.forecast_units for x in after}
    assert {x.product_code: x.actual_units for x in after if x.actual_units} == {"1": 12}


def test_steady_new_and_forgotten_products(spark):
    rows = sold(*(("steady", -1 - 28 * i, 10) for i in range(30)), ("new", -2, 6), ("forgotten", -3000, 9))
    got = {x.product_code: x.forecast_units for x in demand.forecast_demand(spark.createDataFrame(rows, SCHEMA), FIRST.date()).collect()}
    assert got == {"steady": 10, "new": 6, "forgotten": 0}


def test_no_sales(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert demand.forecast_demand(none).collect() == [] and demand.forecast_demand(none).columns == ["product_code", "forecast_units", "actual_units"]
    one_day = spark.createDataFrame(sold(("1", 0, 3)), SCHEMA)
    assert demand.forecast_demand(one_day).collect() == []
