"""Data-quality views of the raw feeds and of a run's rejects.

All of them are single aggregations (with map-side combining) whose output is
tiny; where a per-column breakdown is needed, the aggregation produces one
wide row per feed and the unpivot happens afterwards, on that one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_wall_clock, seconds_between, utc_of_instant
from tillroll.functions.numbers import PRICE_TYPE, QUANTITY_TYPE, to_decimal
from tillroll.functions.text import is_blank, is_padded, null_if_missing, strip_ws
from tillroll.schemas import BUSINESS_KEY
from tillroll.sources.feeds import FEEDS, UNIFIED_FIELDS

DAY = 86400


def reject_reason_summary(rejects: DataFrame) -> DataFrame:
    """Rejected lines and units per source and exact reason."""
    return rejects.groupBy("source_dataset", "reason").agg(
        F.count(F.lit(1)).alias("rejected_lines"),
        F.sum("quantity").cast("decimal(26,6)").alias("rejected_units"),
    )


def _unparseable_rule(name: str, spec) -> Column | None:
    c = F.col(name)
    if name == "quantity":
        return to_decimal(c, QUANTITY_TYPE).isNull()
    if name == "unit_price":
        return to_decimal(c, PRICE_TYPE).isNull()
    if name == "invoice_date":
        return parse_wall_clock(c, spec.date_layouts).isNull()
    return None


def feed_quality_profile(standardized: dict[str, DataFrame]) -> DataFrame:
    """Per feed and unified column: rows, missing, blank, unparseable and padded values.

    `missing` is NULL or a missing-value token; `blank` is other text made only
    of white space; `unparseable` is other non-blank text that its cleaning
    rule turns to NULL (quantity, price and invoice date only); `padded` is
    text with white space at either end.
    """
    out = None
    for src, df in standardized.items():
        spec = FEEDS[src]
        aggs = [F.count(F.lit(1)).alias("rows")]
        names = []
        for name in UNIFIED_FIELDS:
            names.append(name)
            c = F.col(name) if name in df.columns else F.lit(None).cast("string")
            missing = null_if_missing(c).isNull()
            blank = ~missing & is_blank(c)
            rule = _unparseable_rule(name, spec) if name in df.columns else None
            unparseable = (~missing & ~blank & rule) if rule is not None else F.lit(False)
            aggs += [
                F.count_if(missing).alias(f"{name}__missing"),
                F.count_if(blank).alias(f"{name}__blank"),
                F.count_if(unparseable).alias(f"{name}__unparseable"),
                F.count_if(F.coalesce(is_padded(c), F.lit(False))).alias(f"{name}__padded"),
            ]
        wide = df.agg(*aggs)
        stack = ", ".join(
            f"'{n}', `{n}__missing`, `{n}__blank`, `{n}__unparseable`, `{n}__padded`" for n in names
        )
        long = wide.selectExpr(
            f"'{src}' AS source_dataset",
            "rows",
            f"stack({len(names)}, {stack}) AS (column_name, missing, blank, unparseable, padded)",
        )
        out = long if out is None else out.unionByName(long)
    return out.select(
        "source_dataset", "column_name", F.col("rows").cast("bigint"),
        *[F.col(c).cast("bigint").alias(c) for c in ("missing", "blank", "unparseable", "padded")],
    )


def source_overlap_report(clean: DataFrame, a: str = "data_csv", b: str = "online_retail_ii") -> DataFrame:
    """Business keys present in both feeds, with row counts and which values differ.

    A column differs when the sets of its non-NULL values differ between the
    feeds. Sets are compared without collecting them: values are stacked as
    (key, column, value) rows, each distinct value records whether each feed
    has it, and a key differs in a column when some value is in one feed only.

    Lines meet by key before they are stacked, so each is shuffled once. Lines
    with a NULL in their key count for neither feed; a filter on the key would
    move below the reading of dates and have it done twice.
    """
    key = list(BUSINESS_KEY)
    whole = F.col(key[0]).isNotNull()
    for k in key[1:]:
        whole = whole & F.col(k).isNotNull()
    in_feed = lambda source: F.coalesce(whole & (F.col("source_dataset") == source), F.lit(False)).cast("int")
    # The rows themselves are stacked as one more column with a single value, so one pass yields all counts.
    fields = {"rows": F.lit(""), "price": F.col("unit_price").cast("string"), "quantity": F.col("quantity").cast("string"),
              "description": F.upper(strip_ws("description"))}
    stacked = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), v.alias("value")) for f, v in fields.items())))
    lines = clean.select(*key, "unit_price", "quantity", "description", in_feed(a).alias("in_a"), in_feed(b).alias("in_b"))
    values = lines.repartition(*key).select(*key, "in_a", "in_b", stacked.alias("v")).where("v.value is not null")
    per_value = values.groupBy(*key, "v.field", "v.value").agg(F.sum("in_a").alias("n_a"), F.sum("in_b").alias("n_b"))
    of = lambda field, value: F.when(F.col("field") == field, value)
    one_sided = (F.col("n_a") > 0) != (F.col("n_b") > 0)
    return per_value.groupBy(*key).agg(
        F.sum(of("rows", F.col("n_a"))).alias("a_rows"),
        F.sum(of("rows", F.col("n_b"))).alias("b_rows"),
        *(F.coalesce(F.max(of(f, one_sided)), F.lit(False)).alias(f"{f}_differs") for f in fields if f != "rows"),
    ).where("a_rows > 0 and b_rows > 0")


def late_arrival_report(clean: DataFrame) -> DataFrame:
    """Lines per feed and lateness band, with the largest lag in whole hours.

    Lag is `landed_at` (an instant) minus the UTC invoice time; bands are in
    whole 24-hour days: under 1, 1-7, 8-30, over 30 (negative lags count as
    same day).
    """
    lag = seconds_between("invoice_date_utc", utc_of_instant("landed_at")).cast("bigint")
    days = F.floor(lag / DAY)
    band = (
        F.when(days < 1, "same_day").when(days <= 7, "1_7_days").when(days <= 30, "8_30_days")
        .otherwise("over_30_days")
    )
    rows = clean.filter(F.col("invoice_date_utc").isNotNull()).select("source_dataset", band.alias("band"),
                                                                      lag.alias("lag"))
    return rows.groupBy("source_dataset", "band").agg(
        F.count(F.lit(1)).alias("lines"),
        F.floor(F.max("lag") / 3600).cast("bigint").alias("max_lag_hours"),
    )

