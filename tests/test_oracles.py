"""Each report over the stored facts equals the same report written as SQL
for DuckDB, on the regular tables and on the copy with nulls and repeats."""

from __future__ import annotations

import pytest

from compare import assert_same, duck, duck_rows, spark_rows
from tillroll.plans import fact_jobs

CASES = sorted(
    name[:-4].lower() for name in dir(fact_jobs) if name.endswith("_SQL") and not name.startswith("_")
)
ORDERED = {"top_products_net_revenue", "top_products_return_rate", "top_products_return_rate_true_totals",
           "heavy_hitter_products", "monthly_net_revenue"}


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("query", CASES)
def test_matches_sql(spark, request, folder_name, query):
    folder = request.getfixturevalue(folder_name)
    got = spark_rows(getattr(fact_jobs, query)(spark, folder))
    want = duck_rows(duck(folder), getattr(fact_jobs, f"{query.upper()}_SQL"))
    assert_same(got, want, ordered=query in ORDERED)
