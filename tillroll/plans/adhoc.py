"""SQL over the warehouse's tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.plans.daily import LOAD_ORDER, SeededWarehouse

# For each run date the rows that stand in each table, and the sales whose product isn't in the catalog.
LOAD_HISTORY = """
WITH stored AS (
  SELECT process_date, 1 AS sales, 0 AS returns, 0 AS rejected,
         CASE WHEN products.product_code IS NULL THEN 1 ELSE 0 END AS uncatalogued
  FROM sales LEFT JOIN products ON products.product_code = sales.product_code
  UNION ALL SELECT process_date, 0, 1, 0, 0 FROM returns
  UNION ALL SELECT process_date, 0, 0, 1, 0 FROM rejected_records
)
SELECT process_date, sum(sales) AS sales, sum(returns) AS returns, sum(rejected) AS rejected,
       sum(uncatalogued) AS uncatalogued_sales
FROM stored GROUP BY process_date
"""


def query(store: SeededWarehouse, statement: str = LOAD_HISTORY) -> DataFrame:
    """The result of a SELECT statement over `products`, `sales`, `returns` and `rejected_records`.

    Each name stands for all rows of the table's newest version at the time of
    the call. The names live in a session of their own, so they hide nothing in
    the caller's. Anything but a query is refused, so no statement changes a table.
    """
    session = store.spark.newSession()
    own = SeededWarehouse(session, store.root, store.seeds)
    for name in LOAD_ORDER:
        own.read(name).createOrReplaceTempView(name)
    return session.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)")
