"""A second extract replaces the first."""

from __future__ import annotations

import os

from tillroll.plans import feed_jobs
from tillroll.session import checkpoint_root


def test_a_rerun_replaces_the_last_extract(spark, odd):
    first = feed_jobs.extract_feeds(spark, odd)
    again = feed_jobs.extract_feeds(spark, odd + "/")
    assert again.count() == first.count() > 0
    root = checkpoint_root(spark).removeprefix("file:")
    stages = [name for name in os.listdir(root) if name.startswith("extracted-")]
    assert len(stages) == 1
    for source in os.listdir(f"{root}/{stages[0]}"):
        assert sorted(os.listdir(f"{root}/{stages[0]}/{source}")) == ["v00000001", "v00000002"]
