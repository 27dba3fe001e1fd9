"""Upkeep of stored facts: rows that were stored again, and ids of customers who left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import ntz_literal
from tillroll.operators.analytics import _customer
from tillroll.schemas import RETURNS_TABLE, FactTable

UNKNOWN = "UNKNOWN"
# The customer id in a rejected line's JSON. Quotes inside a text are escaped there, so no text can look like it.
_PAYLOAD_ID = r'"customer_id":"(?:[^"\\]++|\\.)*+"'


def repeated_rows(facts: DataFrame, table: FactTable, priority: str) -> DataFrame:
    """`row_id, kept_id` of each row that repeats another, which stays for it.

    Rows repeat each other if invoice, product and time are equal. A return
    stored at midnight of its run date had no date when it was loaded; such
    returns repeat each other whatever their times, and never a dated one. A row
    from the source `priority` stays if there is any, then the one of the
    earliest run, then the one with the smallest id.
    """
    time = F.col("invoice_date_utc")
    undated = (time == F.col("process_date").cast("timestamp_ntz")) if table is RETURNS_TABLE else F.lit(False)
    rows = facts.select(
        "invoice_no", "product_code", undated.alias("undated"), F.when(~undated, time).alias("time"),
        F.struct(~F.coalesce(F.col("source_dataset") == priority, F.lit(False)), "process_date", F.col(table.id_column).alias("id")).alias("place"),
    )
    # One struct, so that undated rows, whose time is null, meet each other.
    rows = rows.select(F.struct("invoice_no", "product_code", "undated", "time").alias("key"), "place")
    first = rows.groupBy("key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(first, "key").where("place.id <> first.id").select(F.col("place.id").alias("row_id"), F.col("first.id").alias("kept_id"))


def inactive_customers(sales: DataFrame, returns: DataFrame, cutoff: dt.date) -> DataFrame:
    """`customer` of each identified customer without a sale or return since `cutoff`, as an id without the history feed's ending."""
    times = sales.select(_customer().alias("customer"), "invoice_date_utc").unionByName(returns.select(_customer().alias("customer"), "invoice_date_utc"))
    last = times.where("customer is not null").groupBy("customer").agg(F.max("invoice_date_utc").alias("last"))
    return last.where(F.coalesce(F.col("last") < ntz_literal(cutoff), F.lit(True))).select("customer")


def _marked(rows: DataFrame, customer: Column, inactive: DataFrame, row_id: str) -> DataFrame:
    """The rows with `_erase`: whether their customer is inactive."""
    # Rows without a customer get keys of their own, which match nothing and spread over all tasks.
    key = F.coalesce(customer, F.concat(F.lit("\0"), F.col(row_id).cast("string")))
    gone = inactive.select(F.col("customer").alias("_key"), F.lit(True).alias("_gone"))
    return rows.withColumn("_key", key).join(gone, "_key", "left").withColumn("_erase", F.coalesce("_gone", F.lit(False))).drop("_key", "_gone")


def erase_ids(facts: DataFrame, table: FactTable, inactive: DataFrame) -> DataFrame:
    """The facts with the ids of inactive customers, in either form, replaced by UNKNOWN, and `_erase` where that was done."""
    marked = _marked(facts, _customer(), inactive, table.id_column)
    return marked.withColumn("customer_id", F.when(F.col("_erase"), F.lit(UNKNOWN)).otherwise(F.col("customer_id")))


def erase_payload_ids(log: DataFrame, inactive: DataFrame) -> DataFrame:
    """The reject log with these ids replaced in the lines that it keeps as JSON, and `_erase` where that was done."""
    held = log.withColumn("_id", F.get_json_object("raw_payload", "$.customer_id"))
    marked = _marked(held, _customer("_id"), inactive, "rejected_id").drop("_id")
    erased = F.regexp_replace("raw_payload", _PAYLOAD_ID, f'"customer_id":"{UNKNOWN}"')
    return marked.withColumn("raw_payload", F.when(F.col("_erase"), erased).otherwise(F.col("raw_payload")))
