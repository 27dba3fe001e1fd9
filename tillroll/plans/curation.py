"""The daily transform: raw feeds to curated sales, returns, rejects and products.

Order matters and is kept: feeds are cleaned and stacked, the catalog vote
runs over every clean line, then lines are deduplicated by source priority,
split by the sign of their quantity, sales validated and valued, and sales
netted against their product-day returns.

The deduplicated lines feed three outputs. Rather than caching them in
executor memory (lost with the executor), curation writes one dataset of
curated lines partitioned by `outcome`; each outcome folder is a staged
dataset of its own (sales, returns, rejects), and everything downstream reads
those files, so a later failure never recomputes the deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_day
from tillroll.functions.numbers import EXACT_MONEY
from tillroll.operators.catalog import canonical_descriptions, normalize_descriptions
from tillroll.operators.cleaning import HISTORY_SOURCE, PRODUCT_DAY, by_product_day, clean_lines, dedup_by_priority
from tillroll.operators.revenue import (
    gross_revenue_expr,
    net_of,
    net_revenue,
    net_revenue_prorated,
    outcome_columns,
    return_totals,
    return_value_expr,
)
from tillroll.sources.feeds import FEEDS, read_feed_csv, read_feed_parquet
from tillroll.sources.tables import publish_table, read_table

CURATED_COLUMNS = (
    "source_dataset",
    "invoice_no",
    "product_code",
    "invoice_date_utc",
    "outcome",
    "reason",
    "gross_revenue",
    "net_revenue",
    "return_value",
)


@dataclass
class Curated:
    """One run's curated lines (one row per deduplicated line) and derived products."""

    lines: DataFrame
    products: DataFrame

    def outcome(self, name: str) -> DataFrame:
        return self.lines.filter(F.col("outcome") == name)

    @property
    def sales(self) -> DataFrame:
        return self.outcome("sale")

    @property
    def returns(self) -> DataFrame:
        return self.outcome("return")

    @property
    def rejects(self) -> DataFrame:
        return self.outcome("rejected")


def read_feeds(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Raw feeds keyed by source tag, from Parquet landing tables or delivered CSV files."""
    if fmt == "parquet":
        return {src: read_feed_parquet(spark, p) for src, p in paths.items()}
    if fmt == "csv":
        return {src: read_feed_csv(spark, p, FEEDS[src]) for src, p in paths.items()}
    raise ValueError(f"unknown feed format {fmt!r}")


def value_lines(dedup: DataFrame) -> DataFrame:
    """Deduplicated lines with outcome, reason, UTC day and their value.

    Sales carry `gross_revenue`, returns `quantity_returned` and `return_value`.
    """
    lines = dedup.select("*", *outcome_columns())
    if "process_day" not in lines.columns:
        lines = lines.withColumn("process_day", utc_day("invoice_date_utc"))
    is_sale = F.col("outcome") == "sale"
    is_return = F.col("outcome") == "return"
    return (
        lines.withColumn("gross_revenue", F.when(is_sale, gross_revenue_expr()))
        .withColumn("quantity_returned", F.when(is_return, F.abs("quantity")))
        .withColumn("return_value", F.when(is_return, return_value_expr()))
    )


def net_lines(valued: DataFrame, allocation: str = "per_line") -> DataFrame:
    """Adds `net_revenue` to the sale lines of `valued`.

    `per_line` subtracts the whole product-day return total from every sale
    line of that day; `prorated` shares it in proportion to gross. Lines that
    `by_product_day` brought together are netted where they are.
    """
    if allocation == "per_line" and set(PRODUCT_DAY) <= set(valued.columns):
        returned = F.sum("return_value").over(Window.partitionBy(*PRODUCT_DAY)).cast(EXACT_MONEY)
        return valued.withColumn("net_revenue", net_of(returned)).drop("_place")
    valued = valued.drop("_place")
    totals = return_totals(valued.filter(F.col("outcome") == "return"))
    if allocation == "per_line":
        return net_revenue(valued, totals)
    if allocation == "prorated":
        return net_revenue_prorated(valued, totals).withColumn("net_revenue", F.col("net_revenue").cast("decimal(38,12)"))
    raise ValueError(f"unknown allocation {allocation!r}")


def curate(clean: DataFrame, priority: str = HISTORY_SOURCE, allocation: str = "per_line") -> Curated:
    """Curated lines and derived products from clean lines (lazy; nothing is written)."""
    products = canonical_descriptions(normalize_descriptions(clean))
    dedup = dedup_by_priority(by_product_day(clean), priority)
    return Curated(net_lines(value_lines(dedup), allocation), products)


def curate_feeds(raw_feeds: dict[str, DataFrame], priority: str = HISTORY_SOURCE,
                 allocation: str = "per_line") -> Curated:
    """Curated lines and derived products straight from raw feeds keyed by source tag (lazy)."""
    return curate(clean_lines(raw_feeds), priority, allocation)


def stage_curated(curated: Curated, folder: str) -> Curated:
    """Write the curated lines (split by outcome) and products; return them read back.

    Each `outcome=` folder is one staged dataset (sales, returns, rejects) and
    `products` the derived catalog. Two jobs, each reading the feeds once.
    Both are published as new versions, so a rerun replaces them atomically.
    """
    spark = curated.lines.sparkSession
    lines_path, products_path = f"{folder}/lines", f"{folder}/products"
    publish_table(curated.lines, lines_path, partition_by=["outcome"])
    publish_table(curated.products, products_path)
    return Curated(read_table(spark, lines_path, curated.lines.schema),
                   read_table(spark, products_path, curated.products.schema))
