"""Products that the catalog lacks, against plain Python over the same clean lines."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from tillroll.plans import feed_jobs


def test_uncatalogued_products(spark, sf001, odd):
    for folder in (sf001, odd):
        known = {r.product_code for r in spark.read.parquet(f"{folder}/catalog_products.parquet").collect()}
        lines, seen, names = Counter(), defaultdict(list), defaultdict(Counter)
        for r in feed_jobs.clean_lines(spark, folder).select("product_code", "invoice_date_utc", "description").collect():
            if r.product_code and r.product_code not in known:
                lines[r.product_code] += 1
                seen[r.product_code] += [r.invoice_date_utc] if r.invoice_date_utc else []
                if r.description is not None:
                    names[r.product_code][re.sub(r"^\s+|\s+$", "", r.description).upper()] += 1
        want = {
            code: (n, min(seen[code], default=None), min(names[code], key=lambda d: (-names[code][d], d), default=None))
            for code, n in lines.items()
        }
        assert want
        got = feed_jobs.uncatalogued_products(spark, folder)
        assert got.dtypes == [("product_code", "string"), ("lines", "bigint"), ("first_seen", "timestamp_ntz"), ("canonical_description", "string")]
        assert {r.product_code: tuple(r)[1:] for r in got.collect()} == want
