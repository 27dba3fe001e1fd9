"""Clusters against plain Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tillroll.llm.vector_clusters import cluster_vectors, encode

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string, whole int"


def plain(rows, k, rounds, scale=64):
    points = [(i, [math.floor(x * scale) for x in v]) for i, v in rows]
    order = lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1])
    centres = [p[1] for p in sorted((p for p in points if p[0] is not None), key=order)[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    for turn in range(rounds + 1):
        found = [min((far(v, c), j) for j, c in enumerate(centres)) for _, v in points]
        if turn < rounds:
            for j in range(len(centres)):
                mine = [v for (_, v), (_, own) in zip(points, found, strict=True) if own == j]
                if mine:
                    centres[j] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    inertia = [sum(d for d, own in found if own == j) for j in range(len(centres))]
    return [(i, j, d, inertia[j], sum(inertia), centres[j]) for (i, _), (d, j) in zip(points, found, strict=True)]


@pytest.mark.parametrize("width, chunk", [(2, 1 << 15), (3, 50), (5, 7)])
def test_equals_plain_integers(spark, width, chunk):
    r = np.random.default_rng(width)
    vectors = np.round(r.normal(size=(300, 5)) * 0.4, 2)
    vectors[10:40], vectors[50] = vectors[9], 1e6
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, [0.5] * 5)] * 3 + [(None, [0.1] * 5)]
    odd = [None, [], [0.1] * 4, [math.nan] * 5, [math.inf] * 5, [0.1, None, 0.1, 0.1, 0.1], [1e300] * 5]
    table = [(i, v, None, "x", 1) for i, v in rows + [(900 + i, v) for i, v in enumerate(odd)]]
    got = cluster_vectors(spark.createDataFrame(table, SCHEMA).repartition(3), k=6, dims=5, width=width, chunk=chunk).collect()
    name = lambda x: (x[0] is None, x[0] or 0, x[1:])
    assert sorted(map(tuple, got), key=name) == sorted(plain(rows, 6, 3), key=name)


def test_fewer_vectors_than_clusters_and_none(spark):
    one = spark.createDataFrame([(5, [1.0, 2.0], None, None, None)], SCHEMA)
    assert [tuple(x) for x in cluster_vectors(one, dims=2).collect()] == [(5, 0, 0, 0, 0, [64, 128])]
    assert cluster_vectors(one.limit(0), dims=2).count() == 0


def test_dictionaries_lose_nothing():
    vectors = np.random.default_rng(1).integers(-(1 << 27), 1 << 27, (500, 7))
    vectors[::2] = vectors[0]
    books, codes = encode(vectors, 3)
    assert (np.concatenate([b[c] for b, c in zip(books, codes.T, strict=True)], 1) == vectors).all()
    assert all(len(b) == 251 for b in books)
