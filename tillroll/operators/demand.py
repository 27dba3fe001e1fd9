"""How many units of each product will sell in the next four weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import written

DAYS = 28
# What a forecast may be: this quantile of a product's totals in so many four-week periods before.
CHOICES = tuple((periods, quantile) for periods in (6, 13, 26) for quantile in (0.4, 0.5, 0.6))
# Past periods that are forecast in the same way, to choose by.
TRIALS = 6
# The share of all units by which forecasts of past periods may be off in sum.
MISSED = 0.4
LONGEST = max(periods for periods, _ in CHOICES)


def _quantile(values: Column, quantile: float) -> Column:
    """The quantile of an array of numbers, between two neighbours in proportion; NULL for an empty one."""
    place = (F.size(values) - 1) * F.lit(quantile)
    low = F.floor(place).cast("int")
    ordered = F.array_sort(values)
    below, above = F.get(ordered, low), F.get(ordered, F.ceil(place).cast("int"))
    return below + (above - below) * (place - low)


def choose(history: DataFrame) -> tuple[int, float]:
    """The choice with the smallest absolute error in past periods, of those whose sum was off by `MISSED` at most, if any.

    A low quantile has small errors where most products rarely sell, but misses much of what sells in all.
    """
    # Each past period of a product, with the totals known before it; none where the product was not sold yet.
    trial = lambda ago: F.struct(F.get("totals", ago - 1).alias("sold"), F.slice("totals", ago + 1, LONGEST).alias("totals"))
    ago = F.filter(F.sequence(F.lit(1), F.lit(TRIALS)), lambda i: i < F.size("totals"))
    trials = history.select(F.explode(F.transform(ago, trial)).alias("t")).select("t.*")
    guesses = [_quantile(F.slice("totals", 1, periods), quantile).alias(f"guess{i}") for i, (periods, quantile) in enumerate(CHOICES)]
    sums = [F.sum(value) for i in range(len(CHOICES)) for value in (F.abs(F.col(f"guess{i}") - F.col("sold")), F.col(f"guess{i}"))]
    sold, *past = (x or 0 for x in trials.select("sold", *guesses).agg(F.sum("sold"), *sums).first())
    order = lambda i: (abs(past[2 * i + 1] - sold) > MISSED * sold, past[2 * i], i)
    return CHOICES[min(range(len(CHOICES)), key=order)]


def forecast_demand(sales: DataFrame, first_day: dt.date | None = None) -> DataFrame:
    """`product_code, forecast_units, actual_units` for the 28 UTC days from `first_day` on, for each product sold before.

    A forecast is a quantile of the product's own four-week totals since its
    first sale. How far to look back, and which quantile to take, is learned by
    forecasting earlier periods. Sales from `first_day` on count as
    `actual_units` only. By default the period ends with the latest sale.
    """
    day = F.to_date("invoice_date_utc")
    if first_day is None:
        latest = sales.agg(F.max(day)).first()[0]
        first_day = (latest or dt.date(1970, 1, 1)) - dt.timedelta(days=DAYS - 1)
    # Periods count back from the forecast: 0 is the last one before it, -1 the forecast itself.
    ago = F.floor((F.datediff(F.lit(first_day), day) - 1) / DAYS).cast("int")
    units = sales.select("product_code", ago.alias("ago"), "quantity").where("ago >= -1")
    # Periods too far back to matter are one, which still shows that the product was sold then.
    longest = LONGEST + TRIALS
    units = units.groupBy("product_code", F.least("ago", F.lit(longest)).alias("ago")).agg(F.sum("quantity").alias("units"))
    history = units.groupBy("product_code").agg(F.map_from_entries(F.collect_list(F.struct("ago", "units"))).alias("units"), F.max("ago").alias("oldest"))
    total = lambda i: F.coalesce(F.try_element_at("units", i), F.lit(0))
    totals = F.transform(F.sequence(F.lit(0), F.least("oldest", F.lit(longest - 1))), total)
    history = written(history.where("oldest >= 0").select("product_code", totals.alias("totals"), total(F.lit(-1)).alias("actual_units")), "demand")
    if history.isEmpty():
        return history.select("product_code", F.lit(0.0).alias("forecast_units"), "actual_units")
    periods, quantile = choose(history)
    return history.select("product_code", _quantile(F.slice("totals", 1, periods), quantile).alias("forecast_units"), "actual_units")
