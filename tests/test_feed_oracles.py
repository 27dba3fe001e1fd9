"""Feed scans equal the same scans written as SQL for DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same, duck, duck_rows, spark_rows
from tillroll.plans import feed_jobs

CASES = ["scan_daily_feed", "scan_history_feed", "standardize_columns", "fill_unknown_customer"]


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("query", CASES)
def test_matches_sql(spark, request, folder_name, query):
    folder = request.getfixturevalue(folder_name)
    got = spark_rows(getattr(feed_jobs, query)(spark, folder))
    want = duck_rows(duck(folder), getattr(feed_jobs, f"{query.upper()}_SQL"))
    assert_same(got, want)
