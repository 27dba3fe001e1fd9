"""Raw invoice-line feeds: how each one is named, laid out and read.

A feed is described by a `FeedSpec` (its lineage tag, header map and date
layouts), so adding a third feed is a matter of declaring one more spec. Feeds
can be read from the Latin-1 CSV files they are delivered as, or from a
Parquet landing table that keeps every field as delivered text.

Every reader adds `src_row`, the line's position in its feed as
(file, block, position). Spark has no row order of its own, and "first" or
"last" line decisions (deduplication, catalog votes) must not depend on how
the files happen to be split into tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import DAY_FIRST, ISO
from tillroll.functions.text import null_if_missing

UNIFIED_FIELDS = (
    "invoice_no",
    "product_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Internal columns carried next to the unified fields when present.
LINEAGE = ("src_row", "landed_at")


@dataclass(frozen=True)
class FeedSpec:
    """One raw feed: its lineage tag, header map and accepted date layouts."""

    source: str
    header_map: dict[str, str]
    date_layouts: tuple[str, ...]
    encoding: str = "ISO-8859-1"
    # Quoted fields may hold newlines. That makes a CSV file unsplittable, so a
    # feed known to be single-line can turn it off and be read in parallel.
    multiline: bool = True


# The daily feed: header names as delivered, day-first dates.
DAILY_FEED = FeedSpec(
    source="data_csv",
    header_map={
        "InvoiceNo": "invoice_no",
        "StockCode": "product_code",
        "Description": "description",
        "Quantity": "quantity",
        "InvoiceDate": "invoice_date",
        "UnitPrice": "unit_price",
        "CustomerID": "customer_id",
        "Country": "country",
    },
    date_layouts=(DAY_FIRST, ISO),
)

# The history feed: its own header names (the customer column has been seen
# both with a space and with an underscore) and ISO dates.
HISTORY_FEED = FeedSpec(
    source="online_retail_ii",
    header_map={
        "Invoice": "invoice_no",
        "StockCode": "product_code",
        "Description": "description",
        "Quantity": "quantity",
        "InvoiceDate": "invoice_date",
        "Price": "unit_price",
        "Customer_ID": "customer_id",
        "Customer ID": "customer_id",
        "Country": "country",
    },
    date_layouts=(ISO,),
)

FEEDS = {DAILY_FEED.source: DAILY_FEED, HISTORY_FEED.source: HISTORY_FEED}


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the scan yields tasks for less than half of the cores.

    A feed landed as a few large unsplittable files (one Parquet row group, a
    multi-line CSV) would otherwise be cleaned by a handful of tasks. Row
    positions are taken before and rows are hashed on them, so the layout is
    the same on every attempt. A feed already read as many splits is left
    alone and costs no shuffle; feeds are read side by side, so two of them
    with half as many splits as cores keep every core busy.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 < parallelism:
        return df.repartition(parallelism, F.col("src_row"))
    return df


def file_mark(files: list[str]) -> Column:
    """The part of a file's name that tells these files apart, in the order of their paths.

    Every line carries it through each shuffle, where a whole path would often
    be the longest field. Files of several folders, or with names that a URL
    spells differently, keep their paths.
    """
    names = sorted(file.rpartition("/")[2] for file in files)
    if len({file.rpartition("/")[0] for file in files}) != 1 or not all(re.fullmatch(r"[A-Za-z0-9_.=-]+", n) for n in names):
        return F.col("_metadata.file_path")
    alike = [len(commonprefix(pair)) for pair in zip(names, names[1:])]
    start, end = (min(alike), max(alike) + 1) if alike else (0, 0)
    return F.substring(F.col("_metadata.file_name"), start + 1, end - start)


def read_feed_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A landed feed stored as Parquet text columns, with its row positions."""
    df = spark.read.parquet(path)
    return spread(df.withColumn(
        "src_row",
        F.struct(
            file_mark(df.inputFiles()).alias("file"),
            F.lit(0).cast("bigint").alias("block"),
            F.col("_metadata.row_index").alias("pos"),
        ),
    ))


def _files_by_header(spark: SparkSession, path: str, options: dict) -> dict[tuple[str, ...], list[str]]:
    """The CSV files of `path`, grouped by their header; files without any line are left out.

    One job finds the first line of every file, then each different line is
    parsed once, so the number of jobs doesn't grow with that of the files.
    """
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value", place.alias("place"))
    first = lines.where(F.trim("value") != "").groupBy("file").agg(F.min_by("value", "place").alias("line"))
    # A header with a line end inside quotes goes on behind its first line, so such files are looked at one by one.
    goes_on = F.length(F.regexp_replace("line", '[^"]', "")) % 2 == 1
    alike = first.groupBy("line", F.when(goes_on, F.col("file")).alias("alone")).agg(F.collect_list("file").alias("files"))
    found: dict[tuple[str, ...], list[str]] = {}
    for files in sorted(sorted(unquote(file) for file in row.files) for row in alike.select("files").collect()):
        found.setdefault(tuple(spark.read.options(**options).csv(files[0]).columns), []).extend(files)
    return found


def read_feed_csv(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """A feed as delivered: CSV with a header, every column read as text.

    Doubled quotes, quoted commas and quoted newlines stay inside the field.
    Columns bind by the header of their own file; nothing is inferred. A row
    with more fields than its header, such as one with an unquoted comma, can't
    be told apart into fields: its whole text is kept as the invoice number and
    all else is NULL, so it is rejected later and can be looked up in the log.
    """
    options = {"header": True, "encoding": spec.encoding, "quote": '"', "escape": '"', "multiLine": spec.multiline,
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_line"}
    parts = []
    # Without a single line there is no header to go by, and no row either.
    for header, files in (_files_by_header(spark, path, options) or {tuple(spec.header_map): [path]}).items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in (*header, "_line")])
        # Spark keeps the text of rows that have too few or too many fields; commas inside quoted fields don't count.
        commas = F.length(F.regexp_replace(F.regexp_replace("_line", '(^|,)"(?:[^"]++|"")*+"', "$1"), "[^,]", ""))
        too_long = F.coalesce(commas >= len(header), F.lit(False))
        invoice = next((c for c in header if spec.header_map.get(c) == "invoice_no"), header[0])
        parts.append(spark.read.options(**options).schema(schema).csv(files).select(
            *[F.when(~too_long, F.col(f"`{c}`")).otherwise(F.col("_line") if c == invoice else None).alias(c) for c in header],
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("pos"),
            ).alias("src_row"),
        ))
    return spread(reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts))


def standardize_columns(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rename a feed's headers to the unified names and tag its source.

    Headers match exactly. Columns outside the map are dropped; a mapped column
    the feed lacks is simply absent. Values are not touched. Lineage columns
    (`src_row`, `landed_at`) are carried along when present.
    """
    picked: dict[str, str] = {}
    for raw, unified in spec.header_map.items():
        if raw in df.columns and unified not in picked:
            picked[unified] = raw
    cols = [F.col(f"`{picked[u]}`").alias(u) for u in UNIFIED_FIELDS if u in picked]
    cols.append(F.lit(spec.source).alias("source_dataset"))
    cols += [F.col(c) for c in LINEAGE if c in df.columns]
    return df.select(*cols)


def null_tokens(df: DataFrame) -> DataFrame:
    """Missing-value tokens in the unified text fields become NULL."""
    return df.select(
        *[null_if_missing(c).alias(c) if c in UNIFIED_FIELDS else F.col(c) for c in df.columns]
    )


def scan_feed(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw feed rows as delivered text under unified names, tokens as NULL."""
    return null_tokens(standardize_columns(df, spec))
