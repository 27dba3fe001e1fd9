"""Small hand-built feeds for tests.

The golden fixture is thirteen invoice lines, made up for the tests, whose
every derived table and report was worked out by hand. It exercises priority
deduplication, time-zone gaps and overlaps, each rejection reason, netting of
a same-day return, an undated return and a tie in the catalog vote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

DAILY_HEADERS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID",
                 "Country"]
HISTORY_HEADERS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer_ID",
                   "Country"]

# Feed A (daily feed) rows 1-11 and feed B (history feed) rows 12-13.
GOLDEN_DAILY = [
    ("1001", " x1 ", "red mug", "2", "10/1/2011 10:00", "5.00", "501", "UK"),
    ("1002", "X1", "RED MUG ", "3", "10/1/2011 11:00", "5.00", None, "UK"),
    ("C1003", "X1", "Mug red", "-1", "10/1/2011 12:00", "5.00", "501", "UK"),
    ("1004", "Y2", "lamp", "1", "1/7/2011 0:30", "20.00", " ", "France"),
    ("C1005", "Y2", "desk lamp", "-1", "1/7/2011 9:00", "20.00", "502", "France"),
    ("1006", "Z3", None, "4", "2/2/2011 9:00", "2.50", "503", "Spain"),
    ("1007", "X1", "red mug", "1", "27/3/2011 1:30", "5.00", "501", "UK"),
    ("1008", "X1", "red mug", "1", "30/10/2011 1:30", "0", "501", "UK"),
    ("1009", "  ", None, "1", "2/2/2011 9:00", "1.00", "501", "UK"),
    ("1010", "X1", "red mug", "x", "2/2/2011 9:00", "5.00", "501", "UK"),
    ("C1011", "X1", "red mug", "-2", "junk", "5.00", "501", "UK"),
]
GOLDEN_HISTORY = [
    ("1001", "X1", "Red Mug", "2", "2011-01-10 10:00:00", "6.00", "501", "UK"),
    ("1012", "X1", "red mug", "1", "2011-02-02 09:00:00", "3.00", "503", "Spain"),
]
GOLDEN_RUN_DATE = dt.date(2024, 1, 1)


def feed_frame(spark: SparkSession, rows: list[tuple], headers: list[str], file: str,
               landed_at: list[dt.datetime] | None = None) -> DataFrame:
    """A raw feed as text columns, with row positions in the given order."""
    data = []
    for i, r in enumerate(rows):
        landed = landed_at[i] if landed_at else dt.datetime(2024, 1, 1, 6, 0, tzinfo=dt.timezone.utc)
        data.append((*r, landed, (file, 0, i)))
    schema = ", ".join(f"`{h}` string" for h in headers)
    schema += ", landed_at timestamp, src_row struct<file:string, block:bigint, pos:bigint>"
    return spark.createDataFrame(data, schema)


def golden_feeds(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "data_csv": feed_frame(spark, GOLDEN_DAILY, DAILY_HEADERS, "a.csv"),
        "online_retail_ii": feed_frame(spark, GOLDEN_HISTORY, HISTORY_HEADERS, "b.csv"),
    }


def rows(df: DataFrame, *cols: str) -> list[tuple]:
    """Selected columns as sorted tuples (NULLs first)."""
    out = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda t: tuple((x is not None, x if x is not None else 0) for x in t))


