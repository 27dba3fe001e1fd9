"""Sales and returns: splitting, validation, valuation and netting.

The sign of the quantity alone decides sale or return (an invoice's `C`
prefix plays no part). Only sales are validated. Money stays exact:
`decimal(38,12)` until the warehouse rounds it to cents.

Netting joins each sale to its product-day's return total. The totals are
aggregated before the join, so the join is one-to-one per product-day and its
skew (a popular product) is bounded by one day of that product's sales, which
adaptive execution can split further.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import ntz_literal, utc_day
from tillroll.functions.numbers import EXACT_MONEY

# Rejection reasons, stored as data and matched exactly by downstream reports.
REASON_PRICE = "unit_price <= 0 en venta"
REASON_DATE = "fecha invalida o no convertible a UTC"
REASON_CODE = "product_code vacio"
REASON_QUANTITY = "quantity invalida"

NET_KEY = ("product_code", "process_day")


def split_sales(lines: DataFrame) -> DataFrame:
    """Lines with a positive quantity. A NULL quantity is neither sale nor return."""
    return lines.filter(F.col("quantity") > 0)


def split_returns(lines: DataFrame) -> DataFrame:
    """Lines with zero or negative quantity, with the returned amount as a positive number."""
    return lines.filter(F.col("quantity") <= 0).withColumn("quantity_returned", F.abs("quantity"))


def sale_reason() -> Column:
    """First failing sale rule, or NULL: price, then date, then code.

    A NULL price passes (there is nothing to compare), and is caught later by
    the warehouse's NOT NULL rule.
    """
    price, code = F.col("unit_price"), F.col("product_code")
    return (
        F.when(price.isNotNull() & (price <= 0), F.lit(REASON_PRICE))
        .when(F.col("invoice_date_utc").isNull(), F.lit(REASON_DATE))
        .when(code.isNull() | (F.length(code) == 0), F.lit(REASON_CODE))
    )


def valid_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(sale_reason().isNull())


def rejected_sales(sales: DataFrame) -> DataFrame:
    return sales.withColumn("reason", sale_reason()).filter(F.col("reason").isNotNull())


def invalid_quantity_log(lines: DataFrame) -> DataFrame:
    """Deduplicated lines whose quantity is not a number, logged instead of lost."""
    return lines.filter(F.col("quantity").isNull()).withColumn("reason", F.lit(REASON_QUANTITY))


def gross_revenue_expr() -> Column:
    return (F.col("quantity") * F.col("unit_price")).cast(EXACT_MONEY)


def return_value_expr() -> Column:
    return (F.col("quantity_returned") * F.coalesce(F.col("unit_price"), F.lit(0))).cast(EXACT_MONEY)


def with_gross_revenue(valid: DataFrame) -> DataFrame:
    """Valid sales valued at quantity times price, unrounded, with their UTC day."""
    return valid.withColumn("gross_revenue", gross_revenue_expr()).withColumn(
        "process_day", utc_day("invoice_date_utc")
    )


def with_return_value(returns: DataFrame) -> DataFrame:
    """Returns valued at returned quantity times price, a NULL price counting as 0."""
    return returns.withColumn("return_value", return_value_expr()).withColumn(
        "process_day", utc_day("invoice_date_utc")
    )


def net_key() -> Column:
    """The product-day as one struct column, the key netting joins on.

    A struct is never NULL, so the optimizer infers no NOT NULL filter from
    the join and cannot push one below the deduplication that sales and
    returns share; both branches then reuse one shuffle. Valid sales never
    have a NULL code or day, so NULL-keyed return groups match no sale.
    """
    return F.struct(*[F.col(k) for k in NET_KEY]).alias("_net_key")


def return_totals(valued_returns: DataFrame) -> DataFrame:
    """Exact return value per product-day (`_net_key`), NULL parts included."""
    return valued_returns.groupBy(net_key()).agg(
        F.sum("return_value").cast(EXACT_MONEY).alias("daily_return_value")
    )


def daily_return_totals(valued_returns: DataFrame) -> DataFrame:
    """Exact return value per product and UTC day; groups with a NULL code or day are dropped."""
    return (
        return_totals(valued_returns)
        .select(*[F.col(f"_net_key.{k}").alias(k) for k in NET_KEY], "daily_return_value")
        .filter(F.col("product_code").isNotNull() & F.col("process_day").isNotNull())
    )


def _minus(a: Column, b: Column) -> Column:
    # Narrow both sides by one digit so the difference keeps all 12 decimals.
    return (a.cast("decimal(37,12)") - b.cast("decimal(37,12)")).cast(EXACT_MONEY)


def net_of(returned: Column) -> Column:
    """`gross_revenue` less a return total, of which there may be none."""
    return _minus(F.col("gross_revenue"), F.coalesce(returned, F.lit(0)))


def net_revenue(valued_sales: DataFrame, totals: DataFrame) -> DataFrame:
    """Each sale line less its whole product-day return total (not shared).

    Returns on a product-day with no sale are never subtracted. The result may
    be negative. Lines without a gross value, as returns and rejects are, get NULL.
    """
    joined = valued_sales.withColumn("_net_key", net_key()).join(totals, "_net_key", "left")
    return joined.withColumn("net_revenue", net_of(F.col("daily_return_value"))).drop("daily_return_value", "_net_key")


def prorated_net() -> Column:
    """`gross_revenue` less its share of `daily_return_value`, by its part of `_day_gross`.

    Amounts too large for an exact product take the share as a double, which
    keeps 15 digits of it, so one absurd price never stops a job.
    """
    narrow = lambda name: F.col(name).try_cast("decimal(24,6)")
    day = F.when(F.col("_day_gross") != 0, F.col("_day_gross"))
    exact = F.try_divide(F.try_multiply(narrow("daily_return_value"), narrow("gross_revenue")), day.try_cast("decimal(24,6)"))
    part = (F.col("gross_revenue").cast("double") / day.cast("double")).cast("decimal(20,18)")
    large = F.try_multiply(F.col("daily_return_value").try_cast("decimal(32,6)"), part)
    share = F.coalesce(exact.try_cast("decimal(32,6)"), large.try_cast("decimal(32,6)"), F.lit(0))
    return F.col("gross_revenue").try_cast("decimal(32,6)") - share


def net_revenue_prorated(valued_sales: DataFrame, totals: DataFrame) -> DataFrame:
    """Each sale line less its share of the product-day return total, shared by gross.

    The product-day gross is aggregated and joined rather than computed with a
    window, so a hot product-day is combined map-side and never sorted in one
    task. When the day's gross sums to zero or NULL, lines bear nothing.
    """
    keyed = valued_sales.withColumn("_net_key", net_key())
    sold = keyed.filter(F.col("gross_revenue").isNotNull())
    day_gross = sold.groupBy("_net_key").agg(F.sum("gross_revenue").alias("_day_gross"))
    factors = day_gross.join(totals, "_net_key", "inner")
    joined = keyed.join(factors, "_net_key", "left").drop("_net_key")
    return joined.withColumn("net_revenue", prorated_net().cast("decimal(38,6)")).drop("_day_gross", "daily_return_value")


def patch_return_dates(valued_returns: DataFrame, run_date: dt.date | Column) -> DataFrame:
    """Undated returns get midnight of the run date (a value or a column); `patched` marks them.

    Applied after netting, so a patched return was never netted against any
    sale, and `process_day` is left as it was.
    """
    midnight = run_date.cast("timestamp_ntz") if isinstance(run_date, Column) else ntz_literal(run_date)
    return valued_returns.withColumn("patched", F.col("invoice_date_utc").isNull()).withColumn(
        "invoice_date_utc", F.coalesce(F.col("invoice_date_utc"), midnight)
    )


def outcome_columns() -> list[Column]:
    """`outcome` and `reason` of a deduplicated line: exactly one outcome each."""
    q = F.col("quantity")
    reason = F.when(q.isNull(), F.lit(REASON_QUANTITY)).when(q > 0, sale_reason())
    outcome = (
        F.when(q.isNull(), F.lit("rejected"))
        .when(q <= 0, F.lit("return"))
        .when(sale_reason().isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("sale"))
    )
    return [outcome.alias("outcome"), reason.alias("reason")]


def fill_return_values(returns: DataFrame) -> DataFrame:
    """Stored returns with `exact_value`: the stored value, or where there is none, quantity times price.

    A NULL price counts as 0. `return_value` takes the value if it fits the column.
    """
    value = F.coalesce(F.col("return_value").cast("decimal(38,2)"),
                       (F.col("quantity_returned") * F.coalesce("unit_price", F.lit(0))).cast("decimal(38,2)"))
    filled = returns.withColumn("exact_value", value)
    return filled.withColumn("return_value", F.coalesce("return_value", F.col("exact_value").try_cast("decimal(14,2)")))


def restate_net_revenue(sales: DataFrame, filled_returns: DataFrame) -> DataFrame:
    """Stored sales with `exact_net`: gross less all returns of the same product and UTC day, whichever run stored them.

    A return at midnight of its own run date had no date when it was loaded and
    is never netted. As in the daily load, every sale of a day bears the whole sum.
    `net_revenue` takes the value if it fits the column, and else stays.
    """
    undated = F.col("invoice_date_utc") == F.col("process_date").cast("timestamp_ntz")
    day = F.col("invoice_date_utc").cast("date").alias("_day")
    totals = filled_returns.where(~undated).groupBy("product_code", day).agg(F.sum("exact_value").alias("_returned"))
    joined = sales.withColumn("_day", day).join(totals, ["product_code", "_day"], "left")
    exact = (F.col("gross_revenue") - F.coalesce("_returned", F.lit(0)).cast("decimal(37,2)")).cast("decimal(38,2)")
    restated = joined.withColumn("exact_net", exact)
    net = F.coalesce(F.col("exact_net").try_cast("decimal(14,2)"), F.col("net_revenue"))
    return restated.select(*[net.alias(c) if c == "net_revenue" else F.col(c) for c in sales.columns],
                           F.col("net_revenue").alias("stored_net_revenue"), "exact_net")
