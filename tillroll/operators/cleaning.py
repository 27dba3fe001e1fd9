"""From raw feed text to typed, deduplicated invoice lines.

`clean_lines` types each field with the rules in `tillroll.functions`, then
`dedup_by_priority` keeps one line per business key. Cleaning never shuffles,
and deduplication shuffles at most one row per key per input partition, or
nothing if the lines of each key were brought together before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import local_to_utc, parse_stripped, utc_day
from tillroll.functions.numbers import PRICE_TYPE, QUANTITY_TYPE, stripped_to_decimal
from tillroll.functions.text import fill_unknown, normalize_code, null_if_missing, strip_ws
from tillroll.schemas import BUSINESS_KEY
from tillroll.sources.feeds import FEEDS, FeedSpec, standardize_columns

CLEAN_COLUMNS = (
    "source_dataset",
    "invoice_no",
    "product_code",
    "description",
    "quantity",
    "invoice_date",
    "invoice_date_utc",
    "unit_price",
    "customer_id",
    "country",
)

HISTORY_SOURCE = "online_retail_ii"


def _text(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def clean_feed(std: DataFrame, spec: FeedSpec, zone: str = "Europe/London") -> DataFrame:
    """Typed lines of one standardized feed.

    Dates are parsed with the feed's own layouts before feeds are stacked, so
    one feed's format can never decide how another's text is read. Numbers and
    dates are stripped in a step of their own, as typing them reads them twice.
    """
    lineage = [c for c in ("src_row", "landed_at") if c in std.columns]
    parsed = ("quantity", "unit_price", "invoice_date")
    std = std.select(*[c for c in std.columns if c not in parsed], *[strip_ws(_text(std, c)).alias(c) for c in parsed])
    typed = std.select(
        "source_dataset",
        null_if_missing(_text(std, "invoice_no")).alias("invoice_no"),
        normalize_code(null_if_missing(_text(std, "product_code"))).alias("product_code"),
        null_if_missing(_text(std, "description")).alias("description"),
        stripped_to_decimal("quantity", QUANTITY_TYPE).alias("quantity"),
        parse_stripped("invoice_date", spec.date_layouts).alias("invoice_date"),
        stripped_to_decimal("unit_price", PRICE_TYPE).alias("unit_price"),
        fill_unknown(_text(std, "customer_id")).alias("customer_id"),
        null_if_missing(_text(std, "country")).alias("country"),
        *lineage,
    )
    out = typed.withColumn("invoice_date_utc", local_to_utc("invoice_date", zone))
    return out.select(*CLEAN_COLUMNS, *lineage)


def clean_lines(raw_feeds: dict[str, DataFrame], zone: str = "Europe/London") -> DataFrame:
    """Stack raw feeds (keyed by source tag) into clean lines, repeats kept.

    A feed may come with its own headers or already under the unified names
    (as staged by extraction).
    """
    parts = []
    for src, df in raw_feeds.items():
        std = df if "source_dataset" in df.columns else standardize_columns(df, FEEDS[src])
        parts.append(clean_feed(std, FEEDS[src], zone))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


# What tells apart the product-days whose lines `by_product_day` brings together.
PRODUCT_DAY = ("_place", "product_code", "process_day")


def by_product_day(clean: DataFrame) -> DataFrame:
    """Lines shuffled so that all of one product and UTC day meet, with `PRODUCT_DAY`.

    All lines with one business key meet as well. Lines without a code or a day
    belong to no product-day and are spread by their invoices.
    """
    lines = clean.withColumn("process_day", utc_day("invoice_date_utc"))
    apart = F.when(F.col("product_code").isNull() | F.col("process_day").isNull(), F.col("invoice_no"))
    return lines.withColumn("_place", F.xxhash64("product_code", "process_day", apart)).repartition("_place")


def dedup_by_priority(clean: DataFrame, priority: str = HISTORY_SOURCE,
                      key: tuple[str, ...] = BUSINESS_KEY, newest_first: bool = False) -> DataFrame:
    """One line per business key: the priority source first, then the smallest
    source name, then the first line in its feed's order. With `newest_first`,
    of one source's lines those that landed last go before all others.

    NULL key parts compare equal. Written as a grouped minimum over an ordering
    struct rather than a window: the aggregate is combined map-side, so a key
    holding a large share of all lines costs one row per input partition in
    the shuffle instead of one task sorting every copy.

    The key is read together with the kept line. A later filter on it therefore
    stays above the aggregate, so all that derives from the kept lines, such as
    sales and returns, shares one shuffle, and cleaning runs once. Neither the
    key nor the source is stored in the struct a second time.

    Lines partitioned by their key are sorted once instead of before and after
    a shuffle, but then all copies of a key meet in one task.

    Lines from `by_product_day` are deduplicated where they are, and come out
    in the order of their product-days, so netting them costs no shuffle either.
    """
    placed = set(PRODUCT_DAY) <= set(clean.columns)
    if placed:
        key = (*PRODUCT_DAY, *[k for k in key if k not in PRODUCT_DAY])
    source = F.coalesce(F.col("source_dataset"), F.lit("UNKNOWN"))
    rest = [c for c in clean.columns if c not in (*key, "src_row", "source_dataset")]
    order = F.struct(
        (source != F.lit(priority)).alias("_not_priority"),
        source.alias("_source"),
        *([(-F.unix_micros("landed_at")).alias("_age")] if newest_first else []),
        F.col("src_row").alias("_src_row"),
        F.col("source_dataset").isNotNull().alias("_named"),
        *rest,
    )
    best = clean.groupBy(*key).agg(F.min(order).alias("_best"))
    kept = {c: F.col(f"_best.{c}") for c in rest} | {
        "src_row": F.col("_best._src_row"),
        "source_dataset": F.when(F.col("_best._named"), F.col("_best._source")),
    } | {c: F.col(c) if placed else F.when(F.col("_best").isNotNull(), F.col(c)) for c in key}
    return best.select(*[kept[c].alias(c) for c in clean.columns])
