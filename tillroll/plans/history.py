"""Jobs over the whole history of the warehouse: loading a period, restating stored values, and the catalog's versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import catalog, revenue
from tillroll.operators import warehouse as wh
from tillroll.plans import curation, daily
from tillroll.schemas import RETURNS_TABLE, SALES_TABLE, FactTable
from tillroll.session import written
from tillroll.sources.months import month_of
from tillroll.sources.tables import publish_table, read_table

# Net revenue of stored sales over all returns, for DuckDB.
RESTATE_HISTORY_SQL = """
WITH returned AS (
  SELECT product_code, CAST(invoice_date_utc AS DATE) AS day,
         sum(coalesce(return_value, quantity_returned * coalesce(unit_price, 0))) AS amount
  FROM fact_returns WHERE invoice_date_utc <> CAST(process_date AS TIMESTAMP) GROUP BY ALL
)
SELECT sale_id, net_revenue AS stored_net_revenue, CAST(gross_revenue - coalesce(amount, 0) AS DECIMAL(38, 2)) AS net_revenue
FROM fact_sales LEFT JOIN returned
  ON returned.product_code = fact_sales.product_code AND day = CAST(invoice_date_utc AS DATE)
"""


def landing_date(landed_at: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(landed_at) / 86400).cast("int"))


def _dates(rows: DataFrame) -> list[dt.date]:
    return sorted(x[0] for x in rows.select("process_date").distinct().collect() if x[0])  # one row a day


def _load(store: daily.SeededWarehouse, curated_batch: DataFrame, table: FactTable) -> DataFrame:
    """Load lines of several run dates (`run_date`) into a fact table; returns the refused ones."""
    good, bad = wh.quarantine(wh.conform_columns(curated_batch, table, F.col("run_date"), keep_line=True), table)
    batch = written(daily.last_per_key(good.drop("_line")), "period")
    dates = _dates(batch)
    if dates:
        months = daily.touched_months(store, table, batch, dates)
        stored = store.read(table.name)
        target = stored if months is None else store.facts[table.name].read(months)
        kept = wh.delete_process_dates(target, dates)
        last_id, large = wh.max_id(stored, table.id_column), batch.count() >= kept.count()
        store.publish(table.name, wh.upsert_facts(kept, batch, table, last_id=last_id, large=large), months)
    return bad


def backfill(store: daily.SeededWarehouse, staged: curation.Curated, first: dt.date | None = None, last: dt.date | None = None,
             rejected_at: dt.datetime | None = None) -> None:
    """Load or reload all run dates from `first` to `last` at once, each line under the UTC date on which it landed.

    Rows that these run dates stored before are deleted first. The lines must be
    curated together, whatever the period, so loading a period in parts, in any
    order, gives the same tables as loading it at once. Products are upserted
    from all lines.
    """
    lines = staged.lines.withColumn("run_date", landing_date(F.col("landed_at")))
    if first:
        lines = lines.where(F.col("run_date") >= F.lit(first))
    if last:
        lines = lines.where(F.col("run_date") <= F.lit(last))
    part = curation.Curated(lines, staged.products)
    store.publish("products", catalog.upsert_catalog(store.read("products"), daily.derived_catalog(staged.products)))
    bad_sales = _load(store, part.sales, SALES_TABLE)
    bad_returns = _load(store, revenue.patch_return_dates(part.returns, F.col("run_date")), RETURNS_TABLE)
    entries = wh.reject_entries(part.rejects.withColumn("process_date", F.col("run_date")), ("process_date",))
    for bad in (bad_sales, bad_returns):
        entries = entries.unionByName(wh.reject_entries(bad, ("process_date",)))
    dates = _dates(lines.select(F.col("run_date").alias("process_date")))
    store.publish("rejected_records", wh.rejected_log(store.read("rejected_records"), entries, dates, rejected_at))


def _publish_changed(store: daily.SeededWarehouse, name: str, rows: DataFrame, changed: Column) -> None:
    """Publish the months of `rows` in which `changed` holds for any row."""
    months = None
    if store.version(name) is not None:
        found = rows.where(changed).select(month_of(F.col("invoice_date_utc")).alias("month")).distinct().collect()
        months = {x.month for x in found}
        rows = rows.where(month_of(F.col("invoice_date_utc")).isin(months))
    if months is None or months:
        store.publish(name, rows, months)


def restate(store: daily.SeededWarehouse) -> DataFrame:
    """Recompute stored return values and net revenue over all run dates; rewrites only months in which a value changed.

    Returns each sale's value so far and the exact new one: `sale_id, stored_net_revenue, net_revenue`.
    """
    returns = store.read("returns")
    filled = revenue.fill_return_values(returns.withColumn("_stored", F.col("return_value")))
    sales = written(revenue.restate_net_revenue(store.read("sales"), filled), "restated")
    _publish_changed(store, "returns", filled, ~F.col("return_value").eqNullSafe(F.col("_stored")))
    _publish_changed(store, "sales", sales, ~F.col("net_revenue").eqNullSafe(F.col("stored_net_revenue")))
    return sales.select("sale_id", "stored_net_revenue", F.col("exact_net").alias("net_revenue"))


def update_product_history(store: daily.SeededWarehouse, batch: DataFrame, run_date: dt.date) -> DataFrame:
    """Continue the stored history of products with a catalog batch; the first run starts it from the stored catalog."""
    path = f"{store.root}/product_history"
    start = catalog.catalog_history(store.read("products"))
    stored = read_table(store.spark, path, start.schema)
    history = stored if not stored.isEmpty() else start
    publish_table(catalog.continue_history(history, batch, run_date), path)
    return read_table(store.spark, path, start.schema)
