"""Jobs over the two raw feeds, each a function of (spark, folder).

`folder` holds the landed feeds as Parquet tables `feed_a_lines` (the daily
feed) and `feed_b_lines` (the history feed), plus `catalog_products` for the
catalog jobs. Each job returns a DataFrame; jobs whose purpose is to stage
data write it under the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import local_to_utc as utc_of
from tillroll.functions.dates import parse_wall_clock
from tillroll.functions.numbers import PRICE_TYPE, QUANTITY_TYPE, to_decimal
from tillroll.functions.text import MISSING_TOKENS, fill_unknown, normalize_code, null_if_missing
from tillroll.operators import catalog, cleaning, revenue
from tillroll.operators import families
from tillroll.operators import profiling
from tillroll.operators.warehouse import conform_columns
from tillroll.plans import curation
from tillroll.schemas import BUSINESS_KEY, SALES_TABLE
from tillroll.session import checkpoint_root, scratch_dir, written
from tillroll.sources import feeds
from tillroll.sources.tables import folder_size, publish_table, read_table

DAILY_TABLE = "feed_a_lines"
HISTORY_TABLE = "feed_b_lines"
# Run date used when a job needs one and none is given: the day after the
# feeds' period ends.
DEFAULT_RUN_DATE = dt.date(2023, 3, 1)

LINE_COLUMNS = list(cleaning.CLEAN_COLUMNS)


def table(folder: str, name: str) -> str:
    """Path of the Parquet table `name` in `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def raw_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Both landed feeds, keyed by source tag, with row positions."""
    return curation.read_feeds(
        spark,
        {
            feeds.DAILY_FEED.source: table(folder, DAILY_TABLE),
            feeds.HISTORY_FEED.source: table(folder, HISTORY_TABLE),
        },
    )


def _standardized(spark: SparkSession, folder: str) -> DataFrame:
    parts = [feeds.standardize_columns(df, feeds.FEEDS[src]) for src, df in raw_feeds(spark, folder).items()]
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_lines(raw_feeds(spark, folder))


# What a line's row in the sales table doesn't depend on, and what its value and net revenue don't.
NOT_STORED = ("description", "invoice_date")
NOT_VALUED = (*NOT_STORED, "customer_id", "country")


# Bytes of stored feeds whose lines one task deduplicates; sorted in memory they take about 25 times as much.
FEED_PART = 16 << 20


def _dedup(spark: SparkSession, folder: str, unused: tuple[str, ...] = ()) -> DataFrame:
    # What a job doesn't ask for isn't shuffled along; none over single lines asks when they landed.
    clean = _clean(spark, folder).drop("landed_at", *unused)
    # Lines meet by key before they are sorted, so they are sorted once, in more parts the larger the feeds are.
    parts = sum(folder_size(spark, table(folder, name)) for name in (DAILY_TABLE, HISTORY_TABLE)) // FEED_PART + 1
    more = [parts] if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    return cleaning.dedup_by_priority(clean.repartition(*more, *BUSINESS_KEY))


SCAN_COLUMNS = [*feeds.UNIFIED_FIELDS, "source_dataset"]

# SQL (DuckDB) for the scans, over views named after the landed tables.
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _scan_sql(table_name: str, spec: feeds.FeedSpec) -> str:
    by_unified = {}
    for raw, unified in spec.header_map.items():
        by_unified.setdefault(unified, raw)
    cols = ",\n       ".join(
        f'CASE WHEN "{by_unified[u]}" IN ({_TOKENS}) THEN NULL ELSE "{by_unified[u]}" END AS {u}'
        for u in feeds.UNIFIED_FIELDS
    )
    return f"SELECT {cols},\n       '{spec.source}' AS source_dataset\nFROM {table_name}\n"


SCAN_DAILY_FEED_SQL = _scan_sql(DAILY_TABLE, feeds.DAILY_FEED)
SCAN_HISTORY_FEED_SQL = _scan_sql(HISTORY_TABLE, feeds.HISTORY_FEED)

STANDARDIZE_COLUMNS_SQL = """
SELECT InvoiceNo AS invoice_no, StockCode AS product_code, Description AS description, Quantity AS quantity,
       InvoiceDate AS invoice_date, UnitPrice AS unit_price, CustomerID AS customer_id, Country AS country,
       'data_csv' AS source_dataset
FROM feed_a_lines
UNION ALL
SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer_ID, Country, 'online_retail_ii'
FROM feed_b_lines
"""

FILL_UNKNOWN_CUSTOMER_SQL = f"""
SELECT source_dataset, raw_customer_id,
       CASE WHEN raw_customer_id IS NULL OR raw_customer_id IN ({_TOKENS})
                 OR regexp_matches(raw_customer_id, '^\\s*$') THEN 'UNKNOWN'
            ELSE raw_customer_id END AS customer_id
FROM (SELECT 'data_csv' AS source_dataset, CustomerID AS raw_customer_id FROM feed_a_lines
      UNION ALL
      SELECT 'online_retail_ii', Customer_ID FROM feed_b_lines)
"""


# ---------------------------------------------------------------- scans


def scan_daily_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The daily feed as delivered text, unified names, tokens as NULL, staged as Parquet."""
    raw = feeds.read_feed_parquet(spark, table(folder, DAILY_TABLE))
    return written(feeds.scan_feed(raw, feeds.DAILY_FEED).select(*SCAN_COLUMNS), "raw-daily")


def scan_history_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The history feed as delivered text, unified names, tokens as NULL, staged as Parquet."""
    raw = feeds.read_feed_parquet(spark, table(folder, HISTORY_TABLE))
    return written(feeds.scan_feed(raw, feeds.HISTORY_FEED).select(*SCAN_COLUMNS), "raw-history")


def extract_feeds(spark: SparkSession, folder: str, stage_folder: str | None = None) -> DataFrame:
    """Stage each feed unchanged as its own raw Parquet dataset; return both.

    Each feed is published as a new version of its raw dataset, so a rerun
    replaces the previous extract atomically and either feed can be extracted
    alone. By default the datasets lie in the shared checkpoint folder, in a
    place that depends on `folder` only.
    """
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    stage = stage_folder or f"{checkpoint_root(spark)}/extracted-{source}"
    out = []
    for name, spec in ((DAILY_TABLE, feeds.DAILY_FEED), (HISTORY_TABLE, feeds.HISTORY_FEED)):
        raw = feeds.read_feed_parquet(spark, table(folder, name))
        path = f"{stage}/{spec.source}"
        publish_table(feeds.scan_feed(raw, spec), path)
        out.append(read_table(spark, path))
    cols = ["source_dataset", *feeds.UNIFIED_FIELDS]
    return out[0].select(*cols).unionByName(out[1].select(*cols))


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds renamed to the eight unified columns, values untouched."""
    return _standardized(spark, folder).select(*SCAN_COLUMNS)


# ------------------------------------------------------- field cleaning


def parse_invoice_date(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice-date text and its wall-clock timestamp, per feed row."""
    parts = []
    for src, df in raw_feeds(spark, folder).items():
        spec = feeds.FEEDS[src]
        std = feeds.standardize_columns(df, spec)
        parts.append(std.select(
            "source_dataset",
            F.col("invoice_date").alias("invoice_date_text"),
            parse_wall_clock("invoice_date", spec.date_layouts).alias("invoice_date"),
        ))
    return parts[0].unionByName(parts[1])


def local_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """London wall-clock invoice times of the parsed rows and their UTC instants."""
    parsed = parse_invoice_date(spark, folder).filter(F.col("invoice_date").isNotNull())
    return parsed.select("source_dataset", "invoice_date", utc_of("invoice_date").alias("invoice_date_utc"))


def normalize_product_code(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's delivered product code beside its normalized form (stripped, upper-cased)."""
    std = _standardized(spark, folder)
    return std.select(
        "source_dataset",
        F.col("product_code").alias("raw_code"),
        normalize_code(null_if_missing("product_code")).alias("product_code"),
    )


def coerce_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and price text beside their exact decimal values (NULL unless a plain finite number)."""
    std = _standardized(spark, folder)
    return std.select(
        "source_dataset",
        F.col("quantity").alias("quantity_text"),
        to_decimal(null_if_missing("quantity"), QUANTITY_TYPE).alias("quantity"),
        F.col("unit_price").alias("price_text"),
        to_decimal(null_if_missing("unit_price"), PRICE_TYPE).alias("unit_price"),
    )


def fill_unknown_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered customer id beside its filled form: missing or blank becomes UNKNOWN."""
    std = _standardized(spark, folder)
    return std.select(
        "source_dataset",
        F.col("customer_id").alias("raw_customer_id"),
        fill_unknown("customer_id").alias("customer_id"),
    )


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds as typed, standardized invoice lines, repeats kept."""
    return _clean(spark, folder).select(*LINE_COLUMNS)


def dedup_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """One clean line per business key, the history feed first, then feed order."""
    return _dedup(spark, folder).select(*LINE_COLUMNS)


# --------------------------------------------------- sales and returns


def split_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated lines with a positive quantity."""
    return revenue.split_sales(_dedup(spark, folder)).select(*LINE_COLUMNS)


def split_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated lines with zero or negative quantity, with the returned quantity."""
    return revenue.split_returns(_dedup(spark, folder)).select(*LINE_COLUMNS, "quantity_returned")


def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that pass the price, date and code rules."""
    return revenue.valid_sales(revenue.split_sales(_dedup(spark, folder))).select(*LINE_COLUMNS)


def rejected_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that fail a rule, each with its first failing reason."""
    return revenue.rejected_sales(revenue.split_sales(_dedup(spark, folder))).select(*LINE_COLUMNS, "reason")


def invalid_quantity_log(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated lines whose quantity is not a number, logged with a reason."""
    return revenue.invalid_quantity_log(_dedup(spark, folder)).select(*LINE_COLUMNS, "reason")


def _valued_sales(dedup: DataFrame) -> DataFrame:
    return revenue.with_gross_revenue(revenue.valid_sales(revenue.split_sales(dedup)))


def _valued_returns(dedup: DataFrame) -> DataFrame:
    return revenue.with_return_value(revenue.split_returns(dedup))


def gross_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid sale valued as quantity times unit price, unrounded."""
    return _valued_sales(_dedup(spark, folder, NOT_VALUED)).select(
        "invoice_no", "product_code", "invoice_date_utc", "source_dataset", "quantity", "unit_price", "gross_revenue"
    )


def return_value(spark: SparkSession, folder: str) -> DataFrame:
    """Every return valued as returned quantity times unit price (a missing price counts as zero)."""
    return _valued_returns(_dedup(spark, folder, NOT_VALUED)).select(
        "invoice_no", "product_code", "invoice_date_utc", "quantity_returned", "unit_price", "return_value",
        "process_day",
    )


def daily_return_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total return value per product and UTC day."""
    return revenue.daily_return_totals(_valued_returns(_dedup(spark, folder, NOT_VALUED)))


def net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales netted per line against their whole product-day return total."""
    dedup = _dedup(spark, folder, NOT_VALUED)
    net = revenue.net_revenue(_valued_sales(dedup), revenue.return_totals(_valued_returns(dedup)))
    return net.select("invoice_no", "product_code", "invoice_date_utc", "process_day", "gross_revenue", "net_revenue")


def net_revenue_prorated(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales netted against their share (by gross) of the product-day returns."""
    dedup = _dedup(spark, folder, NOT_VALUED)
    net = revenue.net_revenue_prorated(_valued_sales(dedup), revenue.return_totals(_valued_returns(dedup)))
    return net.select("invoice_no", "product_code", "invoice_date_utc", "process_day", "gross_revenue", "net_revenue")


def patch_return_dates(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Returns after netting, undated ones given midnight of the run date and flagged."""
    patched = revenue.patch_return_dates(_valued_returns(_dedup(spark, folder, NOT_VALUED)), run_date)
    return patched.select("invoice_no", "product_code", "invoice_date_utc", "quantity_returned", "return_value",
                          "patched")


def conform_to_table(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Netted valid sales shaped as the sales table; rows too wide for it are left out."""
    dedup = _dedup(spark, folder, NOT_STORED)
    valued = _valued_sales(dedup)
    net = revenue.net_revenue(valued, revenue.return_totals(_valued_returns(dedup)))
    conformed = conform_columns(net, SALES_TABLE, run_date)
    cols = [c for c in SALES_TABLE.columns if c in conformed.columns]
    return conformed.filter(F.col("violation").isNull()).select(*cols)


def dedup_keep_last(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The conformed sales batch with one row per storage key, the last in batch order."""
    from tillroll.operators.warehouse import dedup_keep_last as keep_last

    dedup = _dedup(spark, folder, NOT_STORED)
    net = revenue.net_revenue(_valued_sales(dedup), revenue.return_totals(_valued_returns(dedup)))
    conformed = conform_columns(net, SALES_TABLE, run_date).filter(F.col("violation").isNull())
    cols = [c for c in SALES_TABLE.columns if c in conformed.columns]
    return keep_last(conformed.select(*cols, "src_row")).select(*cols)


def monthly_net_revenue_from_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """From both raw feeds to net sales per UTC month, nets rounded to cents per line."""
    dedup = _dedup(spark, folder, NOT_VALUED)
    net = revenue.net_revenue(_valued_sales(dedup), revenue.return_totals(_valued_returns(dedup)))
    cents = F.round("net_revenue", 2).cast("decimal(14,2)")
    return (
        net.groupBy(F.date_trunc("month", "invoice_date_utc").cast("timestamp_ntz").alias("mes"))
        .agg(F.sum(cents).cast("decimal(24,2)").alias("ventas_netas"))
        .orderBy("mes")
    )


def curate_feeds(spark: SparkSession, folder: str, stage_folder: str | None = None) -> DataFrame:
    """Stage curated sales, returns, rejects and products; return the curated lines."""
    stage = stage_folder or scratch_dir(spark, "curated")
    staged = curation.stage_curated(curation.curate_feeds(raw_feeds(spark, folder)), stage)
    return staged.lines.select(*curation.CURATED_COLUMNS)


# --------------------------------------------------------------- catalog


def normalize_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with both code and description, descriptions stripped and upper-cased, for the catalog vote."""
    return catalog.normalize_descriptions(_clean(spark, folder)).select("source_dataset", "product_code",
                                                                        "description")


def canonical_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Each product code's most frequent normalized description (ties to the smallest)."""
    return catalog.canonical_descriptions(catalog.normalize_descriptions(_clean(spark, folder)))


def catalog_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Derived catalog rows with defaults for the attributes the feeds lack."""
    return catalog.catalog_defaults(canonical_descriptions(spark, folder))


def dedup_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Derived catalog rows, one per product code, ready to upsert."""
    return catalog.dedup_catalog(catalog_defaults(spark, folder), order_column=None)


def upsert_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after a type-1 upsert of the feed-derived catalog, published in one write."""
    target = spark.read.parquet(table(folder, "catalog_products"))
    return written(catalog.upsert_catalog(target, dedup_catalog(spark, folder)), "products")


def check_catalog_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the upserted catalog that are too long for the product dimension's columns."""
    return catalog.overlong_values(upsert_catalog(spark, folder))


def description_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes delivered with more than one description."""
    return catalog.description_variants(_clean(spark, folder))


def uncatalogued_products(spark: SparkSession, folder: str) -> DataFrame:
    """Codes sold in the feeds that the catalog lacks, with line counts and canonical name."""
    return catalog.uncatalogued_products(_clean(spark, folder), spark.read.parquet(table(folder, "catalog_products")))


def product_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes grouped into families linked, directly or through a chain, by shared descriptions."""
    return families.product_families(catalog.normalize_descriptions(_clean(spark, folder)))


# ------------------------------------------------------------- profiling


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of a run counted by source and reason."""
    dedup = _dedup(spark, folder, NOT_VALUED)
    rejects = revenue.rejected_sales(revenue.split_sales(dedup)).unionByName(revenue.invalid_quantity_log(dedup))
    return profiling.reject_reason_summary(rejects)


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw feed column: missing, blank, unparseable and padded values."""
    return profiling.feed_quality_profile(
        {src: feeds.standardize_columns(df, feeds.FEEDS[src]) for src, df in raw_feeds(spark, folder).items()}
    )


def source_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines present in both feeds by business key: how many agree and where they differ."""
    return profiling.source_overlap_report(_clean(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late lines land after their invoice time, per feed and lateness band."""
    return profiling.late_arrival_report(_clean(spark, folder))
