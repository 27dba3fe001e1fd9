"""Linked vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import near_vectors


# Few blocks in one cluster for each label, and many small clusters that overlap.
@pytest.mark.parametrize("block, filled", [(100, 4), (6, 4)])
def test_links_and_groups_equal_all_pairs(spark, monkeypatch, block, filled):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    monkeypatch.setattr(near_vectors, "FILLED", filled)
    r = np.random.default_rng(1)
    centres = r.normal(size=(60, 16))
    x = np.repeat(centres, 10, 0) + r.normal(size=(600, 16)) * 0.15
    x[5], x[6] = x[4], x[4] * 2
    rows = [(i, v.tolist(), int(i % 20 < 10)) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(600 + i, v, 1) for i, v in enumerate(odd)] + [(700, x[0].tolist(), None), (None, x[0].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows[:600]])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    found = np.array([got[i].n_links for i in range(600)])
    assert (found == linked.sum(1)).all()
    group = np.arange(600)
    for _ in range(600):
        new = np.minimum(group, np.where(linked, group, 600).min(1))
        if (new == group).all():
            break
        group = new
    assert [got[i].component_id for i in range(600)] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in [*range(600, 606), 700])
    assert got[None].kept and got[None].component_id is None
    assert len(got) == len(rows)


def test_every_link_of_a_large_group_of_near_copies_counts(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(4000, 32))
    x[:3000] = x[0] + r.normal(size=(3000, 32)) * 0.2
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(1) - 1
    assert want.sum() > 1_000_000
    assert [got[i] for i in range(len(x))] == want.tolist()


def test_tight_copies_are_counted_without_comparing_their_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 50)
    r = np.random.default_rng(4)
    x = r.normal(size=(1500, 32))
    x[:1000] = x[0] + r.normal(size=(1000, 32)) * 0.06
    x[1000:1020] = x[0] + r.normal(size=(20, 32)) * 0.3
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    members = spark.createDataFrame([("a", i, 1, v.tolist(), False) for i, v in enumerate(x[:1020])], near_vectors._MEMBER)
    pairs, core = near_vectors._blocks(near_vectors._with_core(members, 0.93))
    assert core.count() > 900 and pairs.count() < 1020 * 10
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(table).collect()}
    assert [got[i] for i in range(len(x))] == ((unit @ unit.T >= 0.93).sum(1) - 1).tolist()


def test_missing_links_are_noticed_and_their_label_becomes_one_cluster(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 10)
    monkeypatch.setattr(near_vectors, "FILLED", 1)
    # Clusters that have nothing to do with the vectors: each vector is alone.
    scattered = lambda classes, centres, least: classes.select(F.col("id").cast("string").alias("key"), "id", "copies", "vector", F.lit(False).alias("core"))
    dealt = near_vectors._dealt
    monkeypatch.setattr(near_vectors, "_dealt", lambda *a: (scattered if a[1] else dealt)(*a))
    x = np.repeat(np.random.default_rng(5).normal(size=(100, 16)), 2, 0)
    x[::2] *= 1 + np.random.default_rng(6).random((100, 16)) / 100
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    assert [r.n_links for r in near_vectors.near_vectors(table).collect()] == [1] * 200


def test_neighbours_keep_groups_connected():
    x = np.random.default_rng(7).normal(size=(200, 3))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    graph = np.zeros_like(near)
    for i in range(200):
        at = np.flatnonzero(near[i])
        graph[i, at[near_vectors.pruned(x[at] @ x[i], x[at])]] = True
    reach = lambda a: np.linalg.matrix_power(((a | a.T) | np.eye(200, dtype=bool)).astype(float), 60) > 0
    assert (reach(graph) == reach(near)).all() and graph.sum() < near.sum() / 2


def test_empty_table(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
