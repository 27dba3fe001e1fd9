"""What became of every delivered line in a daily run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import revenue
from tillroll.operators import warehouse as wh
from tillroll.plans import curation, daily
from tillroll.schemas import RETURNS_TABLE, SALES_TABLE, STORAGE_KEY, FactTable


class UnreconciledRun(RuntimeError):
    """Raised when the stored tables don't hold what the delivered lines should have given."""


def _load_fates(batch: DataFrame, table: FactTable, stored_as: str, run_date: dt.date) -> DataFrame:
    """`source_dataset, fate, lines` of a curated batch at the load: stored, refused by the table, or a repeated storage key."""
    good, bad = wh.quarantine(wh.conform_columns(batch, table, run_date, keep_line=True), table)
    keys = good.groupBy(*STORAGE_KEY).agg(F.count(F.lit(1)).alias("n"))
    fates = F.array(F.struct(F.lit(stored_as).alias("fate"), F.lit(1).cast("bigint").alias("lines")),
                    F.struct(F.lit("duplicate").alias("fate"), (F.col("n") - 1).alias("lines")))
    refused = bad.select(F.col("_line.source_dataset").alias("source_dataset"), F.lit("rejected").alias("fate"), F.lit(1).cast("bigint").alias("lines"))
    return keys.select("source_dataset", F.explode(fates).alias("f")).select("source_dataset", "f.*").unionByName(refused)


def line_fates(delivered: DataFrame, staged: curation.Curated, run_date: dt.date) -> DataFrame:
    """`source_dataset, fate, lines`: how many delivered lines end as 'sale', 'return', 'rejected' or 'duplicate'.

    Worked out from the lines alone, without a look at the loaded tables. Every
    row of `delivered` (which has a `source_dataset`) has exactly one fate.
    """
    one = F.lit(1).cast("bigint").alias("lines")
    returns = revenue.patch_return_dates(staged.returns, run_date)
    parts = [
        _load_fates(staged.sales, SALES_TABLE, "sale", run_date),
        _load_fates(returns, RETURNS_TABLE, "return", run_date),
        staged.rejects.select("source_dataset", F.lit("rejected").alias("fate"), one),
        # What deduplication dropped: the lines delivered less those it kept.
        delivered.select("source_dataset", F.lit("duplicate").alias("fate"), one),
        staged.lines.select("source_dataset", F.lit("duplicate").alias("fate"), (-one).alias("lines")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("source_dataset", "fate").agg(F.sum("lines").alias("lines")).where("lines <> 0")


def stored_fates(store: daily.SeededWarehouse, run_date: dt.date) -> DataFrame:
    """`source_dataset, fate, stored`: the rows that the run date wrote to each table."""
    tables = {"sale": "sales", "return": "returns", "rejected": "rejected_records"}
    parts = [store.read(table).where(F.col("process_date") == F.lit(run_date)).select("source_dataset", F.lit(fate).alias("fate"))
             for fate, table in tables.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("source_dataset", "fate").agg(F.count(F.lit(1)).alias("stored"))


def reconcile(store: daily.SeededWarehouse, delivered: DataFrame, staged: curation.Curated, run_date: dt.date) -> DataFrame:
    """`line_fates` of a loaded run, after comparing them with the stored tables; any difference raises `UnreconciledRun`."""
    fates = line_fates(delivered, staged, run_date)
    both = fates.where("fate <> 'duplicate'").join(stored_fates(store, run_date), ["source_dataset", "fate"], "full")
    wrong = both.where("not (lines <=> stored)").collect()  # a few rows for each source
    if wrong:
        raise UnreconciledRun("; ".join(f"{x.source_dataset} {x.fate}: {x.lines or 0} lines, {x.stored or 0} stored" for x in wrong))
    return fates
