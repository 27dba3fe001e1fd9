"""Recommendations against plain SQL, clusters against many plain starts."""

from __future__ import annotations

import numpy as np

from compare import assert_same, duck, duck_rows, spark_rows
from tillroll.operators.customers import customer_clusters
from tillroll.plans import fact_jobs

SCHEMA = "customer_id string, recency_days int, frequency long, monetary decimal(25,2)"


def test_recommendations_equal_plain_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        want = duck_rows(duck(folder), fact_jobs.RECOMMEND_PRODUCTS_SQL)
        assert want
        assert_same(spark_rows(fact_jobs.recommend_products(spark, folder)), want)


def lowest_cost(x, k, starts=200):
    r, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = x[r.choice(len(x), k, replace=False)]
        for _ in range(50):
            own = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([x[own == j].mean(0) if (own == j).any() else centres[j] for j in range(k)])
        best = min(best, ((x - centres[own]) ** 2).sum())
    return best


def test_clusters_are_near_the_best_and_stay_the_same(spark):
    r = np.random.default_rng(2)
    rows = [(str(i), int(r.gamma(2, 40)), int(r.geometric(0.2)), float(round(r.normal(500, 600), 2))) for i in range(300)]
    table = spark.createDataFrame([(a, b, c, f"{d:.2f}") for a, b, c, d in rows], "a string, b int, c long, d string")
    table = table.selectExpr("a as customer_id", "b as recency_days", "c as frequency", "cast(d as decimal(25,2)) as monetary")
    got = sorted(customer_clusters(table).collect(), key=lambda x: int(x.customer_id))
    x = np.log1p(np.array([[b, c, max(d, 0)] for _, b, c, d in rows]))
    x = (x - x.mean(0)) / x.std(0)
    own = np.array([g.cluster for g in got])
    centres = np.array([x[own == j].mean(0) for j in range(4)])
    far = np.sqrt(((x[:, None] - centres) ** 2).sum(2))
    assert np.allclose([g.distance for g in got], far[np.arange(300), own])
    assert (far.min(1) >= 0.99 * far[np.arange(300), own]).all()
    assert sum(g.distance**2 for g in got) <= 1.1 * lowest_cost(x, 4)
    again = {g.customer_id: g.cluster for g in customer_clusters(table.repartition(7)).collect()}
    assert len({(g.cluster, again[g.customer_id]) for g in got}) == 4


def test_few_equal_and_no_customers(spark):
    same = spark.createDataFrame([("1", 3, 1), ("2", 3, 1), ("3", 9, 1)], "customer_id string, recency_days int, frequency long")
    same = same.selectExpr("*", "cast(-5 as decimal(25,2)) as monetary")
    got = {x.customer_id: x for x in customer_clusters(same).collect()}
    assert got["1"].cluster == got["2"].cluster != got["3"].cluster and all(x.distance == 0 for x in got.values())
    assert customer_clusters(spark.createDataFrame([], SCHEMA)).count() == 0
