"""Analytical views of the stored facts: per-day, per-country, per-customer,
per-invoice, approximate summaries, sampling and market baskets.

Every view aggregates each fact table on its own before any join, so joins
are one-to-one on small keyed results and never multiply rows; where sales
and returns only meet in sums, their rows are stacked and grouped once
instead of joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, ntz_literal, utc_day
from tillroll.functions.numbers import ratio

MONEY = "decimal(24,2)"


def daily_product_revenue(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Per product and UTC day: sale lines, units, gross, returned value and net.

    Sale and return rows are stacked and grouped once, so both tables share
    one map-side-combined shuffle and no join is needed; a (product, day)
    with only sales or only returns gets zeros for the other side.
    """
    s = sales.select("product_code", utc_day("invoice_date_utc").alias("day"), F.lit(1).alias("line"),
                     "quantity", F.col("gross_revenue").alias("g"))
    r = returns.select("product_code", utc_day("invoice_date_utc").alias("day"), F.col("return_value").alias("rv"))
    per = s.unionByName(r, allowMissingColumns=True).groupBy("product_code", "day").agg(
        F.sum("line").alias("sale_lines"), F.sum("quantity").alias("units"),
        F.sum("g").alias("g"), F.sum("rv").alias("rv"),
    )
    gross = F.coalesce("g", F.lit(0)).cast(MONEY)
    returned = F.coalesce("rv", F.lit(0)).cast(MONEY)
    return per.select(
        "product_code", "day",
        F.coalesce("sale_lines", F.lit(0)).cast("bigint").alias("sale_lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        gross.alias("gross"), returned.alias("returned"),
        (gross - returned).cast("decimal(25,2)").alias("net"),
    )


def monthly_country_revenue(sales: DataFrame) -> DataFrame:
    """Gross and net per country and UTC month, with the previous calendar month's gross."""
    per = sales.groupBy("country", month_start("invoice_date_utc").alias("month")).agg(
        F.sum("gross_revenue").cast(MONEY).alias("gross"), F.sum("net_revenue").cast(MONEY).alias("net")
    )
    before = Window.partitionBy("country").orderBy("month")  # one row per month
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return per.select("country", "month", "gross", "net", F.when(follows, F.lag("gross").over(before)).alias("prev_gross"))


def _customer(c: str = "customer_id"):
    """Identified customer id with the history feed's trailing '.0' removed; NULL if unidentified."""
    cid = F.col(c)
    return F.when(cid.isNotNull() & (cid != "UNKNOWN"), F.regexp_replace(cid, r"\.0$", ""))


def latest_sale_day_after(sales: DataFrame) -> dt.date:
    """The day after the latest stored sale (a one-value aggregate)."""
    latest = sales.agg(F.max("invoice_date_utc")).first()[0]
    return (latest.date() if latest else dt.date.today()) + dt.timedelta(days=1)


def customer_rfm(sales: DataFrame, returns: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary value per identified customer as of a date."""
    a = as_of or latest_sale_day_after(sales)
    cutoff = ntz_literal(a)
    s = (
        sales.filter(F.col("invoice_date_utc") < cutoff)
        .select(_customer().alias("cid"), "invoice_no", "invoice_date_utc", "gross_revenue")
        .filter(F.col("cid").isNotNull())
        .groupBy("cid")
        .agg(
            F.max("invoice_date_utc").alias("last"),
            F.count_distinct("invoice_no").alias("frequency"),
            F.sum("gross_revenue").alias("g"),
        )
    )
    r = (
        returns.filter(F.col("invoice_date_utc") < cutoff)
        .select(_customer().alias("cid"), "return_value")
        .filter(F.col("cid").isNotNull())
        .groupBy("cid")
        .agg(F.sum("return_value").alias("rv"))
    )
    j = s.join(r, "cid", "left")
    return j.select(
        F.col("cid").alias("customer_id"),
        F.datediff(F.lit(a), F.col("last").cast("date")).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint"),
        (F.col("g") - F.coalesce("rv", F.lit(0))).cast("decimal(25,2)").alias("monetary"),
    )


def _month_number(c: str) -> Column:
    """Months since year 0 of a month-start date, so month differences are subtractions."""
    return F.year(c) * 12 + F.month(c)


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Monthly cohorts of identified customers and how many buy again in later months.

    A customer's cohort is the UTC month of their first sale. For every cohort
    and every later month with purchases, `customers` counts the cohort's
    customers who bought in that month (`months_since` after the cohort),
    `cohort_size` the cohort's customers, and `retention` their ratio.

    Each customer's set of active months is collected with map-side
    combining, so a customer with a third of all lines still ships at most
    one small set per input partition; the set is bounded by the number of
    months, never by the number of lines.
    """
    cid = _customer()
    months = (
        sales.select(cid.alias("cid"), month_start("invoice_date_utc").alias("month"))
        .filter(F.col("cid").isNotNull() & F.col("month").isNotNull())
        .groupBy("cid")
        .agg(F.collect_set("month").alias("months"))
    )
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (_month_number("month") - _month_number("cohort_month")).cast("int")
    per = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return per.select(
        "cohort_month", "months_since", "customers", size.alias("cohort_size"),
    ).select(
        "cohort_month", "months_since", "customers", "cohort_size",
        ratio(F.col("customers"), F.col("cohort_size"), 4, "decimal(24,4)").alias("retention"),
    )


def customer_purchase_intervals(sales: DataFrame) -> DataFrame:
    """How often each identified customer comes back: purchase days and the gaps between them.

    One row per customer: distinct UTC days with a sale, the first and last
    of them, the mean gap in days between consecutive purchase days (the
    span over the number of gaps, NULL for a single day) and the longest gap.

    Purchase days are deduplicated per (customer, day) with map-side
    combining before anything is keyed by customer, so the window that finds
    consecutive days holds one row per purchase day, never a customer's
    lines, however many lines one customer has.
    """
    days = (
        sales.select(_customer().alias("cid"), utc_day("invoice_date_utc").alias("day"))
        .filter(F.col("cid").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("cid").orderBy("day")))
    per = days.withColumn("gap", gap).groupBy("cid").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("gap").alias("max_gap_days"),
    )
    span = F.datediff("last_day", "first_day")
    mean_gap = F.when(F.col("purchase_days") > 1,
                      ratio(span, F.col("purchase_days") - 1, 4, "decimal(24,4)"))
    return per.select(
        F.col("cid").alias("customer_id"), F.col("purchase_days").cast("bigint"), "first_day", "last_day",
        mean_gap.alias("mean_gap_days"), F.col("max_gap_days").cast("int"),
    )


def invoice_totals(sales: DataFrame) -> DataFrame:
    """Per invoice and source: lines, units, gross, distinct products, and its first line's
    time, customer and country (ties to the smallest product code)."""
    first = F.min(F.struct("invoice_date_utc", "product_code", "customer_id", "country"))
    per = sales.groupBy("invoice_no", "source_dataset").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("gross_revenue").cast(MONEY).alias("gross"),
        F.count_distinct("product_code").alias("products"),
        first.alias("f"),
    )
    return per.select(
        "invoice_no", "source_dataset", "lines", "units", "gross", F.col("products").cast("bigint"),
        F.col("f.invoice_date_utc").alias("invoice_time"), F.col("f.customer_id").alias("customer_id"),
        F.col("f.country").alias("country"),
    )


def unmatched_returns(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns of identified customers with no sale of that product to that customer at or before them.

    The earliest sale per (customer, product) decides, so the join is one-to-one.
    """
    first_sale = sales.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "product_code").agg(
        F.min("invoice_date_utc").alias("first_sale")
    )
    r = returns.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != "UNKNOWN"))
    j = r.join(first_sale, ["customer_id", "product_code"], "left")
    matched = F.col("first_sale").isNotNull() & (F.col("first_sale") <= F.col("invoice_date_utc"))
    return j.filter(~matched).select("return_id", "customer_id", "product_code", "return_value")


def return_rate_by_country(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Returned value over gross per country, each sale and return counted once.

    Sale and return values are stacked and summed per country in one
    grouping (a NULL country is one group), with no join between the tables.
    """
    s = sales.select("country", F.col("gross_revenue").alias("g"))
    r = returns.select("country", F.col("return_value").alias("rv"))
    per = s.unionByName(r, allowMissingColumns=True).groupBy("country").agg(
        F.sum("g").alias("g"), F.sum("rv").alias("rv"))
    gross = F.coalesce("g", F.lit(0)).cast(MONEY)
    returned = F.coalesce("rv", F.lit(0)).cast(MONEY)
    return per.select(
        "country", gross.alias("gross"), returned.alias("returned"),
        ratio(returned, gross, 4, "decimal(24,4)").alias("rate"),
    )


def category_monthly_return_rate(sales: DataFrame, returns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Gross, returned value and their ratio per product category and UTC month.

    A sale counts in the month it was sold and a return in the month it came
    back, each once. Both fact tables are first reduced to one row per product
    and month (map-side combined, so a product holding a third of all lines
    still ships one row per input partition). The two results are stacked
    rather than joined, since sales and returns only meet in the final
    per-category sums, and the stack meets the catalog, whose codes are
    unique, so no join multiplies a row. Codes missing from the catalog fall
    under a NULL category.
    """
    s = sales.groupBy("product_code", month_start("invoice_date_utc").alias("month")).agg(
        F.sum("gross_revenue").alias("g"))
    r = returns.groupBy("product_code", month_start("invoice_date_utc").alias("month")).agg(
        F.sum("return_value").alias("rv"))
    stacked = s.unionByName(r, allowMissingColumns=True)
    cat = catalog.select("product_code", "category")
    per = stacked.join(cat, "product_code", "left").groupBy("category", "month").agg(
        F.sum("g").alias("g"), F.sum("rv").alias("rv"))
    gross = F.coalesce("g", F.lit(0)).cast(MONEY)
    returned = F.coalesce("rv", F.lit(0)).cast(MONEY)
    return per.select(
        "category", "month", gross.alias("gross"), returned.alias("returned"),
        ratio(returned, gross, 4, "decimal(24,4)").alias("rate"),
    )


def product_price_history(sales: DataFrame) -> DataFrame:
    """Every unit price each product was sold at, with when it was first and last seen.

    One row per product and price: the first and last sale time at that
    price, its sale lines and units, and `price_seq`, the price's position
    among the product's prices by first sighting (ties by price). Lines are
    reduced per (product, price) before the window, so the window orders a
    product's distinct prices, never its lines.
    """
    per = sales.groupBy("product_code", "unit_price").agg(
        F.min("invoice_date_utc").alias("first_seen"),
        F.max("invoice_date_utc").alias("last_seen"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    order = Window.partitionBy("product_code").orderBy(
        F.col("first_seen").asc_nulls_last(), F.col("unit_price").asc_nulls_last())
    return per.select(
        "product_code", "unit_price", "first_seen", "last_seen", "lines", "units",
        F.row_number().over(order).cast("int").alias("price_seq"),
    )


# ------------------------------------------------------------- sketches


def approx_distinct_products(sales: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct product codes (relative standard error `rsd`)."""
    return sales.agg(F.approx_count_distinct("product_code", rsd).cast("bigint").alias("approx_codes"))


def approx_distinct_customers_by_country(sales: DataFrame, rsd: float = 0.02) -> DataFrame:
    cid = F.col("customer_id")
    known = F.when(cid.isNotNull() & (cid != "UNKNOWN"), cid)
    return sales.groupBy("country").agg(F.approx_count_distinct(known, rsd).cast("bigint").alias("approx_customers"))


def approx_ticket_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line value per country (rank error ~ 1/accuracy)."""
    q = F.percentile_approx("gross_revenue", [0.5, 0.9, 0.99], accuracy)
    per = sales.filter(F.col("gross_revenue").isNotNull()).groupBy("country").agg(q.alias("q"))
    return per.select("country", *[F.col("q")[i].cast("decimal(14,2)").alias(n)
                                   for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_products(sales: DataFrame, k: int = 20) -> DataFrame:
    """The k products sold in the most units.

    Units are summed per product with map-side combining, so the shuffle
    carries at most one row per product per input partition, and the top k is
    taken with a bounded heap; the estimate is exact, which satisfies any
    error bound.
    """
    per = sales.groupBy("product_code").agg(F.sum("quantity").cast("bigint").alias("est_units"))
    return per.orderBy(F.desc("est_units"), F.asc("product_code")).limit(k)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability `fraction`, decided by a hash of (seed, key).

    The decision depends only on the seed and the row's key, never on
    partitioning or task order, so reruns and retried tasks keep the same rows,
    and every stratum (country) is sampled at the same rate.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return df.filter(u < F.lit(fraction))


# --------------------------------------------------------------- baskets


def baskets(sales: DataFrame) -> DataFrame:
    """Distinct product codes per (invoice, source), as an array column `items`.

    A basket is bounded by the number of distinct products, not by the number
    of lines, whatever the invoice's size.
    """
    return (
        sales.filter(F.col("product_code").isNotNull())
        .select("invoice_no", "source_dataset", "product_code")
        .distinct()
        .groupBy("invoice_no", "source_dataset")
        .agg(F.collect_list("product_code").alias("items"))
    )


def frequent_itemsets(sales: DataFrame, min_count: int) -> DataFrame:
    """All product sets contained in at least `min_count` baskets, with their counts.

    Uses Spark's distributed FP-Growth (parallel FP-growth): each item's
    conditional transactions are routed to one group and mined there, so
    baskets are never expanded into all their pairs.
    """
    from pyspark.ml.fpm import FPGrowth

    b = baskets(sales).select("items")
    n = b.count()
    if n == 0:
        return sales.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    # FP-Growth keeps sets with freq >= ceil(minSupport * n); aim half a basket low.
    support = max(min_count - 0.5, 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(b)
    sets = model.freqItemsets
    return sets.filter(F.col("freq") >= min_count).select(F.array_sort("items").alias("items"),
                                                          F.col("freq").cast("bigint"))


def product_pair_support(sales: DataFrame, min_invoices: int = 50) -> DataFrame:
    """Unordered product pairs found together in at least `min_invoices` baskets.

    Products in fewer baskets than that can't be in such a pair and go first.
    Then each basket pairs its remaining products, and pairs are counted
    before they are shuffled.
    """
    lines = sales.filter(F.col("product_code").isNotNull()).select("invoice_no", "source_dataset", "product_code").distinct()
    n = baskets(sales).count()
    often = lines.groupBy("product_code").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_invoices)
    items = baskets(lines.join(often, "product_code", "left_semi")).select(F.array_sort("items").alias("items"))
    first = items.select("items", F.posexplode("items").alias("at", "product_a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    pairs = first.select("product_a", F.explode(later).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("invoices"))
    return counted.filter(F.col("invoices") >= min_invoices).select(
        "product_a", "product_b", "invoices", (F.col("invoices") / F.lit(max(n, 1))).cast("double").alias("support")
    )
