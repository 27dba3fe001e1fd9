"""The daily job: extract, curate and load the warehouse for one run date.

Loading one fact table for run date D:

1. conform the curated batch to the table (types, cents, `process_date = D`);
2. quarantine rows the table would refuse (NOT NULL, positivity, widths,
   overflow) to the reject log instead of aborting the load;
3. keep the last batch row per storage key;
4. delete the target's rows of date D, unless the batch is empty;
5. upsert the batch by storage key, keeping ids of matched rows;
6. publish the new table in one write.

Fact tables are stored month by month, and a load reads and rewrites only the
months of its batch and of the rows that it deletes.

Each table is published atomically as a new version, so a run that stops
part way leaves every table either old or new, and rerunning the same date
converges to the result of one clean run: the catalog upsert and the reject
log replacement are idempotent, and the delete-then-upsert of each fact table
recomputes D's rows from the same batch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import catalog
from tillroll.operators import revenue
from tillroll.operators import warehouse as wh
from tillroll.plans import curation
from tillroll.schemas import PRODUCTS, REJECTED, RETURNS, RETURNS_TABLE, SALES, SALES_TABLE, STORAGE_KEY, FactTable
from tillroll.session import written
from tillroll.sources.feeds import scan_feed, FEEDS
from tillroll.sources.months import MonthTable, month_of
from tillroll.sources.tables import Warehouse, publish_table, read_table

TABLE_SCHEMAS = {"products": PRODUCTS, "sales": SALES, "returns": RETURNS, "rejected_records": REJECTED}
FACT_TABLES = {"sales": SALES_TABLE, "returns": RETURNS_TABLE}
LOAD_ORDER = ("products", "sales", "returns", "rejected_records")


class StoppedRun(RuntimeError):
    """Raised when a run is told to stop after some of its writes."""


class ConstraintViolation(ValueError):
    """Raised before any write when batch rows break table constraints and the
    load was asked to fail rather than quarantine them."""


@dataclass
class FactLoad:
    """A fact table after loading one batch, and the batch rows it refused."""

    table: DataFrame
    quarantined: DataFrame
    changed: bool


class SeededWarehouse(Warehouse):
    """A warehouse whose tables start from existing Parquet tables until first written."""

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        super().__init__(spark, root)
        self.seeds = seeds or {}
        self.facts = {name: MonthTable(spark, self.path(name), t.schema) for name, t in FACT_TABLES.items()}

    def version(self, table: str) -> int | None:
        return self.facts[table].version() if table in self.facts else super().version(table)

    def publish(self, table: str, df: DataFrame, months: set[str] | None = None, **kw) -> str:
        """Publish a new version; of a fact table only the given months are replaced, if any are given."""
        if table in self.facts:
            self.facts[table].publish(df, months)
            return self.path(table)
        return super().publish(table, df, **kw)

    def replaced(self, table: str) -> list[str]:
        return self.facts[table].replaced() if table in self.facts else super().replaced(table)

    def expire(self, table: str) -> int:
        return self.facts[table].expire() if table in self.facts else super().expire(table)

    def read(self, table: str, schema=None) -> DataFrame:
        schema = schema or TABLE_SCHEMAS.get(table)
        if self.version(table) is None and table in self.seeds:
            df = self.spark.read.parquet(self.seeds[table])
            return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return self.facts[table].read() if table in self.facts else super().read(table, schema)


def storable(curated_batch: DataFrame, table: FactTable, run_date: dt.date, on_violation: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """The conformed rows that the table takes, and those it would refuse, which with `on_violation="fail"` raise an error."""
    good, bad = wh.quarantine(wh.conform_columns(curated_batch, table, run_date, keep_line=True), table)
    if on_violation == "fail" and not bad.isEmpty():
        reasons = [r.violation for r in bad.select("violation").distinct().collect()]
        raise ConstraintViolation(f"{table.name}: rows break {', '.join(sorted(reasons))}")
    return good, bad


def last_per_key(staged: DataFrame) -> DataFrame:
    """`dedup_keep_last` for a batch read from files, of which only rows that share their key are shuffled whole.

    A first pass counts hashes of the keys. Those found more than once are
    written, so that Spark knows how few they are before it plans the joins.
    """
    keyed = staged.withColumn("_hash", F.xxhash64(*STORAGE_KEY))
    shared = written(keyed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash"), "shared-keys")
    single = keyed.join(shared, "_hash", "left_anti").drop("_hash")
    return single.unionByName(wh.dedup_keep_last(keyed.join(shared, "_hash", "left_semi").drop("_hash")))


def load_facts(target: DataFrame, curated_batch: DataFrame, table: FactTable, run_date: dt.date,
               source: str | None = None, on_violation: str = "quarantine", last_id: int | None = None) -> FactLoad:
    """Delete run date D (optionally one source only) and upsert the batch.

    An empty batch changes nothing, not even the delete. Rows the table would
    refuse are quarantined (returned for the reject log), or with
    `on_violation="fail"` raise `ConstraintViolation` before anything is written.
    `last_id` is needed if `target` is only part of the table.
    """
    if curated_batch.isEmpty():
        return FactLoad(target, curated_batch.limit(0), changed=False)
    good, bad = storable(curated_batch, table, run_date, on_violation)
    # The upsert reads its batch several times, so that is worked out once and written.
    batch = written(last_per_key(good.drop("_line")).drop("src_row"), f"{table.name}-batch")
    kept = (wh.delete_process_date(target, run_date) if source is None
            else wh.delete_process_date_source(target, run_date, source))
    large = batch.count() >= kept.count()
    return FactLoad(wh.upsert_facts(kept, batch, table, last_id=last_id, large=large), bad, changed=True)


def touched_months(store: SeededWarehouse, table: FactTable, batch: DataFrame, run_dates: list[dt.date]) -> set[str] | None:
    """The months in which a load of `batch` can change stored rows; None (all) for a table that was never published.

    A storage key holds its time, so a batch row only ever meets rows of its
    own month; the rows deleted for their run date add the others.
    """
    if store.version(table.name) is None:
        return None
    stored = store.read(table.name).where(F.col("process_date").isin(run_dates))
    times = batch.select("invoice_date_utc").union(stored.select("invoice_date_utc"))
    return {x.month for x in times.select(month_of(F.col("invoice_date_utc")).alias("month")).distinct().collect()}


def publish_load(store: SeededWarehouse, curated_batch: DataFrame, table: FactTable, run_date: dt.date,
                 source: str | None = None) -> FactLoad:
    """`load_facts` into a stored table, of which only the touched months are read and rewritten."""
    months = touched_months(store, table, curated_batch, [run_date])
    stored = store.read(table.name)
    target = stored if months is None else store.facts[table.name].read(months)
    load = load_facts(target, curated_batch, table, run_date, source, last_id=wh.max_id(stored, table.id_column))
    if load.changed:
        store.publish(table.name, load.table, months)
    return load


def derived_catalog(products: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
    """Catalog batch from canonical descriptions, optionally with attribute columns by code."""
    base = products if attributes is None else catalog.supply_attributes(products, attributes)
    return catalog.dedup_catalog(catalog.catalog_defaults(base), order_column=None)


def load_warehouse(wh_store: SeededWarehouse, staged: curation.Curated, run_date: dt.date,
                   source: str | None = None, rejected_at: dt.datetime | None = None,
                   stop_after: tuple[str, ...] = (), attributes: DataFrame | None = None,
                   on_violation: str = "quarantine") -> dict[str, str]:
    """Load one run's staged curation into the warehouse; return the published paths.

    `source` limits the run-date delete to one source. `attributes` (by
    product code) fills catalog columns the derived catalog lacks.
    `stop_after` names tables after whose publication the run stops (raising
    `StoppedRun`), to exercise restarts. With `on_violation="fail"` both fact
    batches are checked before the first write.
    """
    published: dict[str, str] = {}

    def done(name: str):
        published[name] = wh_store.path(name)
        if name in stop_after:
            raise StoppedRun(f"stopped after writing {name}")

    lines_empty = staged.lines.isEmpty()
    patched = revenue.patch_return_dates(staged.returns, run_date)
    if on_violation == "fail":
        storable(staged.sales, SALES_TABLE, run_date, "fail")
        storable(patched, RETURNS_TABLE, run_date, "fail")

    batch = derived_catalog(staged.products, attributes)
    if not batch.isEmpty():
        wh_store.publish("products", catalog.upsert_catalog(wh_store.read("products"), batch))
        done("products")

    sales = publish_load(wh_store, staged.sales, SALES_TABLE, run_date, source)
    if sales.changed:
        done("sales")

    returns = publish_load(wh_store, patched, RETURNS_TABLE, run_date, source)
    if returns.changed:
        done("returns")

    if not lines_empty:
        entries = wh.reject_entries(staged.rejects)
        for load in (sales, returns):
            if load.changed:
                entries = entries.unionByName(wh.reject_entries(load.quarantined))
        log = wh.rejected_log(wh_store.read("rejected_records"), entries, run_date, rejected_at)
        wh_store.publish("rejected_records", log)
        done("rejected_records")
    return published


def extract(spark: SparkSession, raw_feeds: dict[str, DataFrame], stage: str) -> dict[str, DataFrame]:
    """Stage each raw feed as delivered text under unified names (tokens as NULL).

    Row positions and landing times are staged too, so curation of the staged
    feeds decides "first" and "last" exactly as it would on the feeds.
    """
    out = {}
    for src, df in raw_feeds.items():
        path = f"{stage}/raw/{src}"
        scanned = scan_feed(df, FEEDS[src])
        publish_table(scanned, path)
        out[src] = read_table(spark, path, scanned.schema)
    return out


def table_counts(wh_store: Warehouse) -> DataFrame:
    """Rows per warehouse table, as `table_name, rows_after`."""
    parts = [
        wh_store.read(t).agg(F.count(F.lit(1)).cast("bigint").alias("rows_after")).select(
            F.lit(t).alias("table_name"), "rows_after"
        )
        for t in LOAD_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_run(spark: SparkSession, raw_feeds: dict[str, DataFrame], wh_store: SeededWarehouse, stage: str,
              run_date: dt.date, priority: str = curation.HISTORY_SOURCE, source: str | None = None,
              rejected_at: dt.datetime | None = None, stop_after: tuple[str, ...] = (),
              attributes: DataFrame | None = None, on_violation: str = "quarantine", allocation: str = "per_line") -> DataFrame:
    """Extract, curate and load all four tables for `run_date`; return rows per table.

    `attributes` and `on_violation` are those of `load_warehouse`, `allocation` is that of `curate`.
    """
    staged_raw = extract(spark, raw_feeds, stage)
    curated = curation.curate_feeds(staged_raw, priority, allocation)
    staged = curation.stage_curated(curated, f"{stage}/curated")
    load_warehouse(wh_store, staged, run_date, source, rejected_at, stop_after, attributes, on_violation)
    return table_counts(wh_store)

