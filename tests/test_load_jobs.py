"""The source-scoped load against the plain load on the stored tables.

Limiting the run-date delete to one source must keep exactly the other
sources' rows of that date whose storage key the batch does not overwrite;
everything else is the plain load's result.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tillroll.plans import warehouse_jobs
from tillroll.schemas import STORAGE_KEY

CONTENT = ["invoice_no", "product_code", "quantity", "unit_price", "gross_revenue", "net_revenue",
           "invoice_date_utc", "country", "customer_id", "source_dataset", "process_date"]


def bag(df):
    return Counter(tuple(r) for r in df.select(*CONTENT).collect())


def test_scoped_load_keeps_other_sources_rows_of_the_date(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/fact_sales.parquet")
    source = "online_retail_ii"
    # the latest run date on which another source wrote rows
    run_date = stored.filter(~F.col("source_dataset").eqNullSafe(F.lit(source))) \
        .agg(F.max("process_date")).first()[0]

    plain = warehouse_jobs.load_warehouse(spark, sf001, run_date)
    scoped = warehouse_jobs.load_warehouse_scoped_source(spark, sf001, run_date, source)

    other = stored.filter((F.col("process_date") == F.lit(run_date))
                          & ~F.col("source_dataset").eqNullSafe(F.lit(source)))
    survivors = other.join(plain.select(*STORAGE_KEY), list(STORAGE_KEY), "left_anti")
    assert other.count() > 0
    assert bag(scoped) == bag(plain) + bag(survivors)
    # ids stay unique after the scoped load
    assert scoped.select("sale_id").distinct().count() == scoped.count()
