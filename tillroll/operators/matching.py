"""Which sales a return gives back.

A customer's returns of a product take units from the latest earlier sale that
has any left. So sales pile up and returns take from the top, and what is
matched within a stretch of time stays matched whatever came before or after it.
Stretches are therefore matched on their own first, and only what is left of them
meets in longer ones: even a customer with very many lines is spread over tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.analytics import _customer
from tillroll.session import written

PRICE = T.DecimalType(12, 2)
_EVENT = "customer string, product string, time timestamp_ntz, return_id bigint, sale_id bigint, units int, price decimal(12,2)"
_NAMES = [field.split()[0] for field in _EVENT.split(", ")]
_BATCH = 10_000


def _take_back(batches):
    """Match sorted events; gives matches (with both ids) and what is left of each sale and return."""
    stretch, pile, out, schema = None, [], [], None

    def flush():
        rows = pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*out), schema)], schema=schema)
        out.clear()
        return rows

    for batch in batches:
        schema = schema or pa.schema([batch.schema.field(name) for name in _NAMES])
        for key, *event in zip(*(batch.column(name).to_pylist() for name in ("stretch", *_NAMES))):
            customer, product, time, return_id, sale_id, units, price = event
            if (customer, product, key) != stretch:
                out += pile
                stretch, pile = (customer, product, key), []
            if return_id is None:
                pile.append(event)
                continue
            while units and pile:
                sale = pile[-1]
                taken = min(units, sale[5])
                out.append([customer, product, time, return_id, sale[4], taken, sale[6]])
                units, sale[5] = units - taken, sale[5] - taken
                if not sale[5]:
                    pile.pop()
            if units:
                out.append([customer, product, time, return_id, None, units, None])
            if len(out) >= _BATCH:
                yield flush()
    out += pile
    if out:
        yield flush()


def match_returns(sales: DataFrame, returns: DataFrame, stretches: tuple[str | None, ...] = ("yyyy-MM", None)) -> DataFrame:
    """`return_id, sale_id, units, paid_value`: the units of each sale that each return gives back.

    Returns of identified customers are served by time, then id. Each takes
    units of the same customer's sales of the same product, the latest at or
    before its own time first, at equal times the one with the larger id. Units
    without a sale have a null `sale_id` and `paid_value`. `stretches` are the date
    patterns of the stretches of time to match one after another; the last is None.
    """
    none = F.lit(None)
    event = lambda rows, return_id, sale_id, units, price: rows.select(
        _customer().alias("customer"), F.col("product_code").alias("product"), F.col("invoice_date_utc").alias("time"),
        return_id.cast("bigint").alias("return_id"), sale_id.cast("bigint").alias("sale_id"), F.col(units).cast("int").alias("units"), price.cast(PRICE).alias("price"),
    ).where("customer is not null and product is not null and units > 0")
    given_back = event(returns, F.col("return_id"), none, "quantity_returned", none)
    # Only sales up to the pair's last return can be given back.
    last = given_back.groupBy("customer", "product").agg(F.max("time").alias("last"))
    sold = event(sales, none, F.col("sale_id"), "quantity", F.col("unit_price")).join(last, ["customer", "product"]).where("time <= last").drop("last")
    left, matched = given_back.unionByName(sold), None
    for pattern in stretches:
        stretch = F.date_format("time", pattern) if pattern else F.lit("")
        keys = ["customer", "product", "stretch"]
        events = left.withColumn("stretch", stretch).repartition(*keys).sortWithinPartitions(*keys, "time", F.col("return_id").isNotNull(), F.coalesce("return_id", "sale_id"))
        done = written(events.mapInArrow(_take_back, _EVENT), "matched-returns")
        found = done.where("return_id is not null and sale_id is not null")
        matched = found if matched is None else matched.unionByName(found)
        left = done.where("return_id is null or sale_id is null")
    rows = matched.unionByName(left.where("return_id is not null"))
    return rows.select("return_id", "sale_id", "units", (F.col("units") * F.col("price")).cast("decimal(24,2)").alias("paid_value"))
