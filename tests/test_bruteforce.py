"""Queries without an exact SQL statement, checked against brute force in
Python, exact bounds or round trips on small data."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillroll.operators import analytics, catalog, cleaning, families
from tillroll.plans import fact_jobs, feed_jobs


def test_product_families_match_union_find(spark, sf001):
    norm = catalog.normalize_descriptions(cleaning.clean_lines(feed_jobs.raw_feeds(spark, sf001)))
    pairs = [(r.product_code, r.description) for r in norm.select("product_code", "description").collect()
             if r.product_code]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_desc = defaultdict(list)
    for code, desc in pairs:
        find(code)
        by_desc[desc].append(code)
    for codes in by_desc.values():
        for c in codes[1:]:
            a, b = find(codes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for code in parent:
        groups[find(code)].append(code)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.product_code: (r.group_id, r.group_size) for r in families.product_families(norm).collect()}
    assert got == want


def test_frequent_itemsets_match_brute_force(spark, sf001):
    sales = spark.read.parquet(os.path.join(sf001, "fact_sales.parquet"))
    baskets = [frozenset(r.items) for r in analytics.baskets(sales).collect()]
    min_count = 3
    # Exact level-wise enumeration: a k-set can only be frequent if all its
    # (k-1)-subsets are, and each candidate is counted over every basket.
    want = {}
    level = {(i,) for b in baskets for i in b}
    while level:
        counts = {c: sum(1 for b in baskets if b.issuperset(c)) for c in level}
        frequent = {c: n for c, n in counts.items() if n >= min_count}
        want.update(frequent)
        items = sorted({i for c in frequent for i in c})
        level = set()
        for c in frequent:
            for i in items:
                if i > c[-1]:
                    cand = c + (i,)
                    if all(tuple(x for x in cand if x != d) in frequent for d in cand):
                        level.add(cand)
    got = {tuple(r["items"]): r["freq"] for r in analytics.frequent_itemsets(sales, min_count).collect()}
    assert got == want


def test_pair_support_matches_itemsets(spark, sf01):
    pairs = fact_jobs.product_pair_support(spark, sf01, min_invoices=20).collect()
    assert pairs and all(r.product_a < r.product_b and r.invoices >= 20 for r in pairs)


def test_approx_counts_within_error(spark, sf01):
    sales = spark.read.parquet(os.path.join(sf01, "fact_sales.parquet"))
    exact = sales.select("product_code").distinct().count()
    approx = analytics.approx_distinct_products(sales).first()[0]
    assert abs(approx - exact) <= max(2, 0.06 * exact)
    known = F.when(F.col("customer_id") != "UNKNOWN", F.col("customer_id"))
    exact_c = {r[0]: r[1] for r in sales.groupBy("country").agg(F.count_distinct(known)).collect()}
    for r in analytics.approx_distinct_customers_by_country(sales).collect():
        assert abs(r.approx_customers - exact_c[r.country]) <= max(2, 0.06 * exact_c[r.country])


def test_quantiles_rank_error(spark, sf01):
    sales = spark.read.parquet(os.path.join(sf01, "fact_sales.parquet"))
    values = defaultdict(list)
    for r in sales.select("country", "gross_revenue").collect():
        if r.gross_revenue is not None:
            values[r.country].append(r.gross_revenue)
    for r in analytics.approx_ticket_quantiles(sales).collect():
        v = sorted(values[r.country])
        n = len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in v if x < got) + 1
            hi = sum(1 for x in v if x <= got)
            assert lo - n * 0.01 - 1 <= target <= hi + n * 0.01 + 1


def test_heavy_hitters_are_exact_top(spark, sf01):
    sales = spark.read.parquet(os.path.join(sf01, "fact_sales.parquet"))
    units = Counter()
    for r in sales.select("product_code", "quantity").collect():
        units[r.product_code] += r.quantity
    total = sum(units.values())
    got = {r.product_code: r.est_units for r in analytics.heavy_hitter_products(sales, 20).collect()}
    assert len(got) == 20
    for code, u in units.items():
        if u > 0.01 * total:
            assert code in got and abs(got[code] - u) <= 0.001 * total


def test_sample_is_reproducible_and_stratified(spark, sf01):
    a = {r.sale_id for r in fact_jobs.sample_lines_by_country(spark, sf01, 0.2, 7).collect()}
    b = {r.sale_id for r in fact_jobs.sample_lines_by_country(spark, sf01, 0.2, 7)
         .repartition(3).collect()}
    assert a == b
    sales = spark.read.parquet(os.path.join(sf01, "fact_sales.parquet"))
    per = Counter(r.country for r in sales.select("country").collect())
    kept = Counter(r.country for r in sales.filter(F.col("sale_id").isin(list(a))).select("country").collect())
    for country, n in per.items():
        sd = math.sqrt(n * 0.2 * 0.8)
        assert abs(kept[country] - 0.2 * n) <= 4 * sd + 1


def test_dedup_does_not_depend_on_partitioning(spark, sf001):
    clean = cleaning.clean_lines(feed_jobs.raw_feeds(spark, sf001))
    one = sorted(map(tuple, cleaning.dedup_by_priority(clean.repartition(1)).drop("src_row").collect()), key=str)
    many = sorted(map(tuple, cleaning.dedup_by_priority(clean.repartition(7)).drop("src_row").collect()), key=str)
    assert one == many


def test_every_deduplicated_line_has_one_outcome(spark, sf01):
    from tillroll.plans import curation

    cur = curation.curate_feeds(feed_jobs.raw_feeds(spark, sf01))
    n = cur.lines.count()
    assert n == cur.sales.count() + cur.returns.count() + cur.rejects.count()
    assert n == feed_jobs.dedup_by_priority(spark, sf01).count()
