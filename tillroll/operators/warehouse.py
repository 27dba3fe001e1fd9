"""Idempotent loading of fact tables, expressed as pure DataFrame functions.

Every function takes the current table (and a batch) and returns the new
table; nothing is modified in place. A job then publishes the result in one
write (see `tillroll.sources.tables`), so the delete of a run date and the
upsert of its batch become visible together.

Scale notes. The batch is one day; the target is the whole history. The
upsert therefore never shuffles the target against the batch in a full
outer join: the target is anti-joined with the batch's keys and the batch is
left-joined with the target, and adaptive execution turns both into
broadcast joins whenever the measured batch side is small, leaving the big
table to stream through map tasks without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import month_start, ntz_literal
from tillroll.functions.numbers import round_half_away
from tillroll.schemas import REJECTED, STORAGE_KEY, FactTable

REASON_OVERFLOW = "valor fuera de rango para la tabla"

# Columns written to the reject log's JSON payload, in this order.
PAYLOAD_COLUMNS = (
    "source_dataset",
    "invoice_no",
    "product_code",
    "description",
    "quantity",
    "quantity_returned",
    "invoice_date",
    "invoice_date_utc",
    "unit_price",
    "customer_id",
    "country",
)


def _conform_column(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.IntegerType):
        return round_half_away(c, 0, "int")
    if isinstance(dtype, T.DecimalType):
        return round_half_away(c, dtype.scale, dtype.simpleString())
    return c.try_cast(dtype)


def conform_columns(batch: DataFrame, table: FactTable, run_date: dt.date | Column, keep_line: bool = False) -> DataFrame:
    """Batch rows shaped as `table`: its columns that exist in the batch, typed
    and rounded half away from zero, `process_date` stamped with the run date,
    which may be a column if rows belong to different runs.

    Adds `violation`: the reason a row cannot be stored as is (a value too wide
    for its column), else NULL. `src_row` is kept; with `keep_line` the
    original line is kept too, as the struct `_line`, for the reject log.
    """
    present = [f for f in table.schema.fields if f.name in batch.columns and f.name != table.id_column
               and f.name != "process_date"]
    conformed = [_conform_column(f.name, f.dataType).alias(f.name) for f in present]
    overflow = F.lit(False)
    for f in present:
        overflow = overflow | (F.col(f.name).isNotNull() & _conform_column(f.name, f.dataType).isNull())
    extra = [F.col(c) for c in ("src_row",) if c in batch.columns]
    if keep_line:
        extra.append(F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS if c in batch.columns]).alias("_line"))
    return batch.select(
        *conformed,
        (run_date if isinstance(run_date, Column) else F.lit(run_date)).cast("date").alias("process_date"),
        *extra,
        F.when(overflow, F.lit(REASON_OVERFLOW)).alias("violation"),
    )


def constraint_rules(table: FactTable, columns: list[str]) -> list[tuple[str, Column]]:
    """(rule name, failing condition) for the row-level constraints of `table`."""
    rules = []
    for c in table.not_null:
        if c in columns and c != table.id_column:
            rules.append((f"{c}:not_null", F.col(c).isNull()))
    for c in table.positive:
        if c in columns:
            rules.append((f"{c}:positive", F.col(c) <= 0))
    for c, width in table.widths.items():
        if c in columns:
            rules.append((f"{c}:max_length_{width}", F.length(c) > width))
    return rules


def first_violation(table: FactTable, columns: list[str]) -> Column:
    """Name of the first failing row rule, or NULL."""
    expr = None
    for name, failed in constraint_rules(table, columns):
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def quarantine(conformed: DataFrame, table: FactTable) -> tuple[DataFrame, DataFrame]:
    """Split conformed rows into storable rows and rows for the reject log.

    A stored row must satisfy the table's NOT NULL, positivity and width rules;
    otherwise inserting it would abort the whole load.
    """
    reason = F.coalesce(F.col("violation"), first_violation(table, conformed.columns))
    tagged = conformed.withColumn("violation", reason)
    good = tagged.filter(F.col("violation").isNull()).drop("violation")
    bad = tagged.filter(F.col("violation").isNotNull())
    return good, bad


def dedup_keep_last(batch: DataFrame, key: tuple[str, ...] = STORAGE_KEY, order_column: str = "src_row") -> DataFrame:
    """One row per storage key: the last in batch order (largest `order_column`)."""
    if order_column not in batch.columns:
        raise ValueError(f"batch needs an order column {order_column!r}")
    rest = [c for c in batch.columns if c not in key]
    best = batch.groupBy(*key).agg(
        F.max(F.struct(F.col(order_column).alias("_o"), *[F.col(c) for c in rest if c != order_column])).alias("_b")
    )
    return best.select(
        *[F.col(c) if c in key else (F.col("_b._o") if c == order_column else F.col(f"_b.{c}")).alias(c)
          for c in batch.columns]
    )


def delete_process_date(target: DataFrame, run_date: dt.date) -> DataFrame:
    """Every row except those written by `run_date`."""
    d = F.lit(run_date).cast("date")
    return target.filter(~F.col("process_date").eqNullSafe(d))


def delete_process_dates(target: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Every row except those written by one of `run_dates`."""
    written = F.col("process_date").isin(run_dates) if run_dates else F.lit(False)
    return target.filter(~F.coalesce(written, F.lit(False)))


def delete_process_date_source(target: DataFrame, run_date: dt.date, source: str | None) -> DataFrame:
    """Every row except those of `run_date` from `source` (NULL matches NULL)."""
    d = F.lit(run_date).cast("date")
    s = F.lit(source).cast("string")
    return target.filter(~(F.col("process_date").eqNullSafe(d) & F.col("source_dataset").eqNullSafe(s)))


def max_id(target: DataFrame, id_column: str) -> int:
    """Largest id in use (0 for an empty table); one small aggregate job."""
    v = target.agg(F.max(id_column)).first()[0]
    return int(v) if v is not None else 0


def new_ids(start_after: int) -> Column:
    """Unique ids above `start_after`, gaps allowed.

    `monotonically_increasing_id` is unique across partitions without any
    shuffle or single-task numbering; the writer fixes the values.
    """
    return F.lit(start_after + 1) + F.monotonically_increasing_id()


def upsert_facts(target: DataFrame, batch: DataFrame, table: FactTable,
                 key: tuple[str, ...] = STORAGE_KEY, last_id: int | None = None, large: bool = False) -> DataFrame:
    """Merge a conformed, deduplicated batch into a fact table by storage key.

    Keys only in the target keep their rows. Keys in both keep the target's id
    and take every column the batch carries, NULLs included (so `process_date`
    moves to the batch's run date); columns the batch lacks keep target values.
    Keys only in the batch get new ids above every id in use. Upserting the
    same batch again changes nothing.

    The target only ever meets the batch's keys, and on the side a hash join
    builds from: an anti-join keeps its untouched rows and a semi-join pulls
    out the few rows the batch matches, which alone meet the batch's values.
    When the batch is small enough to broadcast, the target is scanned
    without being shuffled; when it is not, both joins hash the target the
    same way, so the target's shuffle is computed once and reused.

    A `large` batch, with about as many rows as the target or more, meets it in
    one full join instead, which shuffles and sorts either side once.

    If `target` is only part of a table, `last_id` must be the largest id in all of it.
    """
    idc = table.id_column
    cols = table.columns
    carried = [c for c in cols if c in batch.columns and c != idc]
    b = batch.select(*carried)
    start = max_id(target, idc) if last_id is None else last_id
    if large:
        t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols])
        joined = b.withColumn("_new", F.lit(True)).join(t, [b[k] == t[f"_t_{k}"] for k in key], "full_outer")
        new = {c: F.col(c) for c in carried} | {idc: F.coalesce(F.col(f"_t_{idc}"), new_ids(start))}
        return joined.select(*[F.when(F.col("_new"), new[c]).otherwise(F.col(f"_t_{c}")).alias(c) if c in new
                               else F.col(f"_t_{c}").alias(c) for c in cols])
    keys = b.select(*key)
    untouched = target.join(keys, list(key), "left_anti").select(*cols)
    matched = target.join(keys, list(key), "left_semi")
    t = matched.select(*[F.col(c).alias(f"_t_{c}") if c not in key else F.col(c) for c in cols])
    joined = b.join(t, list(key), "left")
    out = []
    for c in cols:
        if c == idc:
            out.append(F.coalesce(F.col(f"_t_{idc}"), new_ids(start)).alias(idc))
        elif c in key or c in carried:
            out.append(F.col(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    return untouched.unionByName(joined.select(*out))


def check_constraints(df: DataFrame, table: FactTable, key: tuple[str, ...] = STORAGE_KEY) -> DataFrame:
    """One row per violation: `table_name, row_id, rule`.

    Row rules are evaluated in a single pass into an array that is exploded.
    Repeated storage keys are found by aggregating key counts and joining the
    (few) repeated keys back, which never sorts a hot key in one task; every
    occurrence but the one with the smallest id is reported as `duplicate_key`.
    """
    idc = table.id_column
    rules = constraint_rules(table, df.columns)
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    row_level = df.select(F.col(idc).alias("row_id"), F.explode(failed).alias("rule"))
    k = [F.col(c) for c in key]
    repeated = (
        df.filter(F.col(idc).isNotNull())
        .groupBy(*k)
        .agg(F.count(F.lit(1)).alias("n"), F.min(idc).alias("_first"))
        .filter("n > 1")
    )
    dup = (
        df.join(repeated, [df[c].eqNullSafe(repeated[c]) for c in key], "inner")
        .filter(F.col(idc) != F.col("_first"))
        .select(F.col(idc).alias("row_id"), F.lit("duplicate_key").alias("rule"))
    )
    return row_level.unionByName(dup).select(F.lit(table.name).alias("table_name"), "row_id", "rule")


def _json(line) -> Column:
    return F.to_json(line, {"ignoreNullFields": "false"})


def reject_entries(rejects: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """`source_dataset, reason, raw_payload` for rejected lines or quarantined conformed rows, and the columns in `carry`.

    The payload is the line as a JSON object of its columns by name, NULLs
    written as null, so entries from differently shaped batches stack.
    """
    if "_line" in rejects.columns:
        return rejects.select(F.col("_line.source_dataset").alias("source_dataset"),
                              F.col("violation").alias("reason"), _json(F.col("_line")).alias("raw_payload"), *carry)
    cols = [c for c in PAYLOAD_COLUMNS if c in rejects.columns]
    return rejects.select("source_dataset", "reason", _json(F.struct(*[F.col(c) for c in cols])).alias("raw_payload"), *carry)


def rejected_log(log: DataFrame, entries: DataFrame, run_date: dt.date | list[dt.date],
                 rejected_at: dt.datetime | None = None) -> DataFrame:
    """The reject log with `run_date`'s rows replaced by this run's `reject_entries`.

    With a list of run dates, the rows of all of them are replaced, and each
    entry brings its own `process_date`.

    Each new row gets a unique id above those in use, the run's time and date.
    """
    several = isinstance(run_date, list)
    d = F.col("process_date") if several else F.lit(run_date).cast("date")
    at = ntz_literal(rejected_at) if rejected_at else F.localtimestamp()
    kept = delete_process_dates(log, run_date if several else [run_date])
    start = max_id(log, "rejected_id")
    new = entries.select(
        new_ids(start).alias("rejected_id"),
        F.col("source_dataset").cast("string"),
        F.col("reason").cast("string"),
        F.col("raw_payload").cast("string"),
        at.alias("rejected_at"),
        d.cast("date").alias("process_date"),
    )
    fields = [f.name for f in REJECTED.fields]
    return kept.select(*fields).unionByName(new.select(*fields))


def with_invoice_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("invoice_month", month_start("invoice_date_utc"))


def clustered_layout(sales: DataFrame, partitions: int | None = None) -> DataFrame:
    """Sales with `invoice_month`, range-partitioned and sorted for writing.

    Range partitioning on (month, product, country) balances tasks even when
    one month holds most rows, and each task's rows come out sorted, so the
    files of a month partition have tight min/max statistics on product and
    country for Parquet row-group skipping. Time and id follow as range keys, so
    a product that one country buys all the time is spread over several tasks.
    """
    n = partitions or int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = with_invoice_month(sales)
    order = ("invoice_month", "product_code", "country", "invoice_date_utc", "sale_id")
    return keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
