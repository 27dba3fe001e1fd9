"""Upkeep jobs over a stored warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import catalog, categories, upkeep
from tillroll.plans import curation, daily
from tillroll.session import scratch_dir, written
from tillroll.sources.months import month_of
from tillroll.sources.tables import delete_folder

# Removed rows of both fact tables, for DuckDB.
REMOVE_REPEATED_FACTS_SQL = """
WITH facts AS (
  SELECT 'sales' AS table_name, sale_id AS id, invoice_no, product_code, false AS undated, invoice_date_utc AS time, source_dataset, process_date FROM fact_sales
  UNION ALL
  SELECT 'returns', return_id, invoice_no, product_code, undated, CASE WHEN NOT undated THEN invoice_date_utc END, source_dataset, process_date
  FROM (SELECT *, invoice_date_utc = CAST(process_date AS TIMESTAMP) AS undated FROM fact_returns)
), ranked AS (
  SELECT table_name, id, first_value(id) OVER (
    PARTITION BY table_name, invoice_no, product_code, undated, time
    ORDER BY source_dataset IS NOT DISTINCT FROM 'online_retail_ii' DESC, process_date, id) AS kept
  FROM facts
)
SELECT table_name, id AS row_id, kept AS kept_id FROM ranked WHERE id <> kept
"""

# Customer ids of all fact rows once those inactive since 2020-09-01 are erased, for DuckDB.
ERASE_INACTIVE_CUSTOMERS_SQL = """
WITH facts AS (
  SELECT 'sales' AS table_name, sale_id AS row_id, customer_id, invoice_date_utc FROM fact_sales
  UNION ALL SELECT 'returns', return_id, customer_id, invoice_date_utc FROM fact_returns
), named AS (
  SELECT *, CASE WHEN customer_id <> 'UNKNOWN' THEN regexp_replace(customer_id, '\\.0$', '') END AS customer FROM facts
)
SELECT table_name, row_id, CASE WHEN customer IS NOT NULL AND max(invoice_date_utc) OVER (PARTITION BY customer) < TIMESTAMP '2020-09-01'
  THEN 'UNKNOWN' ELSE customer_id END AS customer_id
FROM named
"""


def _republish(store: daily.SeededWarehouse, name: str, rows: DataFrame, changed: DataFrame | None = None) -> None:
    """Publish a fact table's new rows: all of a table never published, else the months in which `changed` rows lie."""
    months = None
    if store.version(name) is not None and changed is not None:
        months = {x.month for x in changed.select(month_of(F.col("invoice_date_utc")).alias("month")).distinct().collect()}
        if not months:
            return
        rows = rows.where(month_of(F.col("invoice_date_utc")).isin(months))
    store.publish(name, rows, months)


def remove_repeated_facts(store: daily.SeededWarehouse, priority: str = curation.HISTORY_SOURCE) -> DataFrame:
    """Remove sales and returns that later runs stored again; returns `table_name, row_id, kept_id` of each removed row."""
    parts = []
    for name, table in daily.FACT_TABLES.items():
        facts = store.read(name)
        removed = written(upkeep.repeated_rows(facts, table, priority), "repeated")
        ids = removed.select(F.col("row_id").alias(table.id_column))
        _republish(store, name, facts.join(ids, table.id_column, "left_anti"), facts.join(ids, table.id_column, "left_semi"))
        parts.append(removed.select(F.lit(name).alias("table_name"), "row_id", "kept_id"))
    return parts[0].unionByName(parts[1])


def erase_inactive_customers(store: daily.SeededWarehouse, cutoff: dt.date) -> DataFrame:
    """Remove the ids of customers inactive since `cutoff` from both fact tables and the reject log.

    Returns `table_name, row_id, customer_id` of all facts afterwards. Replaced
    data that this store object wrote is deleted; what earlier runs left behind is
    named by `store.replaced(table)`, for the warehouse's owner to delete.
    """
    ids = scratch_dir(store.spark, "inactive")
    upkeep.inactive_customers(store.read("sales"), store.read("returns"), cutoff).write.parquet(ids)
    inactive = store.spark.read.schema("customer string").parquet(ids)
    parts = []
    for name, table in daily.FACT_TABLES.items():
        facts = written(upkeep.erase_ids(store.read(name), table, inactive), "erased")
        _republish(store, name, facts.drop("_erase"), facts.where("_erase"))
        parts.append(facts.select(F.lit(name).alias("table_name"), F.col(table.id_column).alias("row_id"), "customer_id"))
    log = written(upkeep.erase_payload_ids(store.read("rejected_records"), inactive), "erased-log")
    if not log.where("_erase").isEmpty():
        store.publish("rejected_records", log.drop("_erase"))
    for name in (*daily.FACT_TABLES, "rejected_records"):
        store.expire(name)
    delete_folder(store.spark, ids)
    return parts[0].unionByName(parts[1])


def categorize_products(store: daily.SeededWarehouse, canonical: DataFrame) -> DataFrame:
    """Find categories for the stored products that have none and for those in `canonical` that the catalog lacks.

    The catalog gets the categories found, and a row for each product it
    lacked. Categories and names already stored stay. Returns what was found
    for each product.
    """
    stored = store.read("products")
    named = canonical.where("product_code <> ''")
    products = stored.join(named, "product_code", "full").select(
        "product_code", F.coalesce("canonical_name", "canonical_description").alias("canonical_name"), "category")
    found = written(categories.categorize_products(products), "categories")

    category = F.when(categories.lacks_category() & (F.col("similarity") > 0), F.col("_found")).otherwise(F.col("category"))
    old = stored.join(found.select("product_code", "similarity", F.col("category").alias("_found")), "product_code", "left")
    new = named.join(stored, "product_code", "left_anti").join(found.select("product_code", "category"), "product_code")
    old = old.withColumn("category", category).select(stored.columns)
    store.publish("products", old.unionByName(catalog.catalog_defaults(new).select(stored.columns)))
    return found
