"""Repeated facts, erased customers and matched returns against plain SQL and a plain loop over units."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, duck_rows, spark_rows
from tillroll.operators.matching import match_returns
from tillroll.plans import daily, upkeep, warehouse_jobs
from tillroll.schemas import REJECTED

CUTOFF = dt.date(2020, 9, 1)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_removed_rows_equal_plain_sql_and_a_second_run_removes_none(spark, request, folder):
    folder = request.getfixturevalue(folder)
    store = warehouse_jobs._seeded(spark, folder)
    before = {name: store.read(name).count() for name in daily.FACT_TABLES}
    removed = upkeep.remove_repeated_facts(store)
    assert_same(spark_rows(removed), duck_rows(duck(folder), upkeep.REMOVE_REPEATED_FACTS_SQL))
    gone = {r.table_name: r["count"] for r in removed.groupBy("table_name").count().collect()}
    assert gone["returns"] > 0
    assert {name: store.read(name).count() + gone.get(name, 0) for name in before} == before
    versions = [store.version(name) for name in before]
    assert upkeep.remove_repeated_facts(store).count() == 0
    assert [store.version(name) for name in before] == versions


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_erased_ids_equal_plain_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    want = duck_rows(duck(folder), upkeep.ERASE_INACTIVE_CUSTOMERS_SQL)
    assert_same(spark_rows(warehouse_jobs.erase_inactive_customers(spark, folder)), want)


def test_no_version_keeps_erased_ids(spark, sf001):
    store = daily.SeededWarehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for name, source in (("sales", "fact_sales"), ("returns", "fact_returns")):
        store.publish(name, spark.read.parquet(f"{sf001}/{source}.parquet"))
    known = store.read("sales").where("customer_id <> 'UNKNOWN'")
    last = known.groupBy(F.regexp_replace("customer_id", r"\.0$", "").alias("id")).agg(F.max("invoice_date_utc").alias("t")).collect()
    returned = {r.customer_id.removesuffix(".0") for r in store.read("returns").where("customer_id is not null").collect()}
    gone = min(r.id for r in last if r.t.date() < CUTOFF and r.id not in returned)
    stays = min(r.id for r in last if r.t.date() >= CUTOFF)
    # Made-up rejected lines; the second one's description quotes an id.
    lines = [{"customer_id": gone + ".0", "description": "mug"}, {"customer_id": stays, "description": f'"customer_id":"{gone}"'}, {"customer_id": None}]
    log = [(i, "data_csv", "quantity invalida", json.dumps(x, separators=(",", ":")), None, CUTOFF) for i, x in enumerate(lines)]
    store.publish("rejected_records", spark.createDataFrame(log, REJECTED))
    total = store.read("sales").agg(F.sum("gross_revenue"), F.count("*")).first()
    upkeep.erase_inactive_customers(store, CUTOFF)
    payloads = [json.loads(r.raw_payload) for r in store.read("rejected_records").orderBy("rejected_id").collect()]
    assert payloads == [{"customer_id": "UNKNOWN", "description": "mug"}, *lines[1:]]
    assert store.read("sales").agg(F.sum("gross_revenue"), F.count("*")).first() == total
    files = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet").parquet(f"{store.root}/sales")
    assert files.count() == total[1] and files.where(F.col("customer_id").isin(gone, gone + ".0")).count() == 0
    assert all(not store.replaced(name) for name in ("sales", "returns", "rejected_records"))
    versions = [store.version(name) for name in ("sales", "returns", "rejected_records")]
    upkeep.erase_inactive_customers(store, CUTOFF)
    assert [store.version(name) for name in ("sales", "returns", "rejected_records")] == versions


def plain_matches(sales, returns):
    left, out = {s[0]: s[4] for s in sales}, []
    plain = lambda customer: None if customer in (None, "UNKNOWN") else customer.removesuffix(".0")
    for rid, customer, product, time, units in sorted(returns, key=lambda r: (r[3], r[0])):
        if plain(customer) is None:
            continue
        for s in sorted(sales, key=lambda s: (s[3], s[0]), reverse=True):
            if plain(s[1]) == plain(customer) and s[2] == product and s[3] <= time and left[s[0]] and units:
                taken = min(units, left[s[0]])
                left[s[0]], units = left[s[0]] - taken, units - taken
                out.append((rid, s[0], taken, taken * s[5]))
        if units:
            out.append((rid, None, units, None))
    return out


def test_matches_equal_a_plain_loop(spark):
    r = random.Random(3)
    who = ["7", "7.0", "8", "UNKNOWN", None]
    # Few different times, so that many are equal, over three months.
    when = lambda: dt.datetime(2020, r.choice((1, 2, 3)), r.randint(1, 4), r.randint(8, 10))
    sales = [(i, r.choice(who), r.choice("AB"), when(), r.randint(1, 5), r.randint(1, 9)) for i in range(300)]
    returns = [(i, r.choice(who), r.choice("ABC"), when(), r.randint(1, 12)) for i in range(120)]
    names = "customer_id string, product_code string, invoice_date_utc timestamp_ntz"
    a = spark.createDataFrame(sales, f"sale_id long, {names}, quantity int, unit_price int")
    b = spark.createDataFrame(returns, f"return_id long, {names}, quantity_returned int")
    got = [(x.return_id, x.sale_id, x.units, None if x.paid_value is None else int(x.paid_value)) for x in match_returns(a, b).collect()]
    key = lambda x: (x[0], x[1] is None, x[1] or 0)
    assert sorted(got, key=key) == sorted(plain_matches(sales, returns), key=key)
    assert match_returns(a, b.limit(0)).count() == 0


def test_stored_returns_are_whole_and_no_sale_is_overdrawn(spark, sf01):
    got = warehouse_jobs.match_returns_to_sales(spark, sf01)
    returned = spark.read.parquet(f"{sf01}/fact_returns.parquet").select("return_id", "quantity_returned")
    assert got.groupBy("return_id").agg(F.sum("units").alias("n")).join(returned, "return_id").where("n <> quantity_returned").count() == 0
    sold = spark.read.parquet(f"{sf01}/fact_sales.parquet").select("sale_id", "quantity")
    given = got.where("sale_id is not null").groupBy("sale_id").agg(F.sum("units").alias("n"))
    assert given.count() > 0 and given.join(sold, "sale_id").where("n > quantity").count() == 0
