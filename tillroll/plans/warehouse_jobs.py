"""Warehouse loading jobs, each a function of (spark, folder).

`folder` holds the two landed feeds and the current warehouse tables
(`fact_sales`, `fact_returns`, `catalog_products`). Jobs that publish tables
write a warehouse under the session's shared checkpoint folder, seeded from
those tables, and never modify the input folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, demand, matching, revenue
from tillroll.operators import warehouse as wh
from tillroll.plans import adhoc, curation, daily, history, reconcile, upkeep
from tillroll.plans.feed_jobs import DEFAULT_RUN_DATE, NOT_STORED, canonical_descriptions, dedup_catalog, raw_feeds, table
from tillroll.schemas import RETURNS_TABLE, SALES_TABLE, STORAGE_KEY
from tillroll.session import scratch_dir, written

# The time recorded on reject-log rows of the registered jobs, fixed so that
# reruns of a job compare equal.
RUN_TIME = dt.datetime(2023, 3, 1, 6, 0, 0)


def _seeded(spark: SparkSession, folder: str, root: str | None = None) -> daily.SeededWarehouse:
    return daily.SeededWarehouse(
        spark,
        root or scratch_dir(spark, "warehouse"),
        seeds={
            "sales": table(folder, "fact_sales"),
            "returns": table(folder, "fact_returns"),
            "products": table(folder, "catalog_products"),
        },
    )


def _curated(spark: SparkSession, folder: str) -> curation.Curated:
    return curation.curate_feeds(raw_feeds(spark, folder))


def load_warehouse(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Curate both feeds and load products, sales, returns and rejects for one run date.

    Returns the new sales table.
    """
    store = _seeded(spark, folder)
    staged = curation.stage_curated(_curated(spark, folder), f"{store.root}/_staging")
    daily.load_warehouse(store, staged, run_date, rejected_at=RUN_TIME)
    return store.read("sales")


def load_warehouse_scoped_source(spark: SparkSession, folder: str, run_date: dt.date | None = None,
                                 source: str = curation.HISTORY_SOURCE) -> DataFrame:
    """The load of `load_warehouse` with the run-date delete limited to one source.

    Rows a run date wrote from other sources stay unless the batch overwrites
    their storage key, so one feed can be reloaded for a date without
    touching what another feed delivered. The run date defaults to the
    latest one stored, the source to the history feed. Returns the new sales
    table.
    """
    seeded = spark.read.parquet(table(folder, "fact_sales"))
    run_date = run_date or seeded.agg(F.max("process_date")).first()[0] or DEFAULT_RUN_DATE
    store = _seeded(spark, folder)
    staged = curation.stage_curated(_curated(spark, folder), f"{store.root}/_staging")
    daily.load_warehouse(store, staged, run_date, source=source, rejected_at=RUN_TIME)
    return store.read("sales")


def daily_run(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE,
              priority: str = curation.HISTORY_SOURCE) -> DataFrame:
    """The whole daily job for one run date; rows per warehouse table afterwards."""
    store = _seeded(spark, folder)
    return daily.daily_run(spark, raw_feeds(spark, folder), store, f"{store.root}/_staging", run_date, priority,
                           rejected_at=RUN_TIME)


def restart_daily_run(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE,
                      stopped_after: tuple[str, ...] = ("sales",)) -> DataFrame:
    """A daily run that stops after some of its writes, then a full rerun of the same date.

    Every table is replaced atomically, so the stopped run leaves each table
    old or new, and the rerun converges to one clean run.
    """
    store = _seeded(spark, folder)
    stage = f"{store.root}/_staging"
    feeds = raw_feeds(spark, folder)
    try:
        daily.daily_run(spark, feeds, store, stage, run_date, rejected_at=RUN_TIME, stop_after=stopped_after)
    except daily.StoppedRun:
        pass
    return daily.daily_run(spark, feeds, store, stage, run_date, rejected_at=RUN_TIME)


def _sales_batch(spark: SparkSession, folder: str, run_date: dt.date) -> DataFrame:
    """The run's conformed, storable, deduplicated sales batch, written once: the upsert reads it several times."""
    clean = cleaning.clean_lines(raw_feeds(spark, folder)).drop("landed_at", *NOT_STORED)
    lines = cleaning.dedup_by_priority(cleaning.by_product_day(clean))
    sales = curation.net_lines(curation.value_lines(lines)).where(F.col("outcome") == "sale")
    conformed = wh.conform_columns(sales, SALES_TABLE, run_date)
    good, _ = wh.quarantine(conformed, SALES_TABLE)
    return written(wh.dedup_keep_last(good).drop("src_row"), "sales-batch")


def upsert_facts(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Stored sales merged with the run's sales batch by storage key."""
    target = spark.read.parquet(table(folder, "fact_sales"))
    batch = _sales_batch(spark, folder, run_date)
    return wh.upsert_facts(target, batch, SALES_TABLE)


def assign_row_ids(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Ids after the upsert: kept for matched rows, new and unused for inserted ones."""
    return upsert_facts(spark, folder, run_date).select("sale_id", *STORAGE_KEY)


def idempotent_load(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Stored sales after deleting the run date and upserting the run's sales, published as one write.

    The curation is staged first, as the daily job does, so the emptiness
    check and the load read staged files instead of curating twice.
    """
    store = _seeded(spark, folder)
    staged = curation.stage_curated(_curated(spark, folder), f"{store.root}/_staging")
    daily.publish_load(store, staged.sales, SALES_TABLE, run_date)
    return store.read("sales")


def rejected_log(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The stored reject log with one run's rejected sales, unparseable quantities and load-time quarantines."""
    store = _seeded(spark, folder)
    staged = curation.stage_curated(_curated(spark, folder), f"{store.root}/_staging")
    entries = wh.reject_entries(staged.rejects)
    returns = revenue.patch_return_dates(staged.returns, run_date)
    for batch, fact in ((staged.sales, SALES_TABLE), (returns, RETURNS_TABLE)):
        _, refused = wh.quarantine(wh.conform_columns(batch, fact, run_date, keep_line=True), fact)
        entries = entries.unionByName(wh.reject_entries(refused))
    store.publish("rejected_records", wh.rejected_log(store.read("rejected_records"), entries, run_date, RUN_TIME))
    return store.read("rejected_records")


def backfill_warehouse(spark: SparkSession, folder: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Load a whole period of run dates at once, each line under the date on which it landed; the new sales table."""
    store = _seeded(spark, folder)
    staged = curation.stage_curated(_curated(spark, folder), f"{store.root}/_staging")
    history.backfill(store, staged, first, last, rejected_at=RUN_TIME)
    return store.read("sales")


def restate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored net revenue before and after netting all returns, whichever run loaded them."""
    return history.restate(_seeded(spark, folder))


def product_history(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Every state of each product with its period of validity, after the run's catalog upsert."""
    return history.update_product_history(_seeded(spark, folder), dedup_catalog(spark, folder), run_date)


def query_warehouse(spark: SparkSession, folder: str, statement: str = adhoc.LOAD_HISTORY, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """An SQL statement's result over the four tables after a daily run; by default the load history."""
    store = _seeded(spark, folder)
    daily.daily_run(spark, raw_feeds(spark, folder), store, f"{store.root}/_staging", run_date, rejected_at=RUN_TIME)
    return adhoc.query(store, statement)


def reconcile_run(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """What became of every delivered line in a daily run, by source, checked against the tables it loaded."""
    store = _seeded(spark, folder)
    stage = f"{store.root}/_staging"
    raw = daily.extract(spark, raw_feeds(spark, folder), stage)
    staged = curation.stage_curated(curation.curate_feeds(raw), f"{stage}/curated")
    daily.load_warehouse(store, staged, run_date, rejected_at=RUN_TIME)
    first, *others = [feed.select("source_dataset") for feed in raw.values()]
    for feed in others:
        first = first.unionByName(feed)
    return reconcile.reconcile(store, first, staged, run_date)


def daily_run_with_attributes(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE, attributes: DataFrame | None = None,
                              on_violation: str = "quarantine", allocation: str = "per_line") -> DataFrame:
    """The products after a daily run that is given their attributes, by default those of the current catalog.

    With `on_violation="fail"` a row that breaks a table's constraint stops the
    run before any table is written; `allocation="prorated"` shares returns by gross.
    """
    store = _seeded(spark, folder)
    given = store.read("products").drop("canonical_name") if attributes is None else attributes
    daily.daily_run(spark, raw_feeds(spark, folder), store, f"{store.root}/_staging", run_date, rejected_at=RUN_TIME,
                    attributes=given, on_violation=on_violation, allocation=allocation)
    return store.read("products")


def remove_repeated_facts(spark: SparkSession, folder: str, priority: str = curation.HISTORY_SOURCE) -> DataFrame:
    """The stored sales and returns that later runs had stored again, each with the row that stays for it; both tables lose them."""
    return upkeep.remove_repeated_facts(_seeded(spark, folder), priority)


def match_returns_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales that each identified customer's returns give back, once repeated rows are removed."""
    store = _seeded(spark, folder)
    upkeep.remove_repeated_facts(store)
    return matching.match_returns(store.read("sales"), store.read("returns"))


def erase_inactive_customers(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2020, 9, 1)) -> DataFrame:
    """The customer id of every stored sale and return after erasing customers inactive since the cutoff."""
    return upkeep.erase_inactive_customers(_seeded(spark, folder), cutoff)


def categorize_products(spark: SparkSession, folder: str) -> DataFrame:
    """A category for each product of the catalog and the feeds that has none, by similar names; the catalog is written with them."""
    return upkeep.categorize_products(_seeded(spark, folder), canonical_descriptions(spark, folder))


def forecast_product_demand(spark: SparkSession, folder: str, first_day: dt.date | None = None) -> DataFrame:
    """Units of each product expected in the four weeks from `first_day` on, by default the last four that were loaded."""
    return demand.forecast_demand(load_warehouse(spark, folder), first_day)
