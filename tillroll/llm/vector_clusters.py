"""Exact integer clustering of vectors around centroids, with subvector dictionaries.

Vectors are cut into blocks of a few dimensions. Among many vectors the same
short block turns up again and again, so each chunk of vectors is stored as one
dictionary of distinct subvectors for each block, and a code for each vector
and block. Nothing is rounded: the vectors can be read back as they were.

In each round, a subvector's squared distance to the centroids is computed once
a chunk, and a vector's distance is the sum of what its codes point to. The sums
that move the centroids come from the same dictionaries, by counting codes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import slices
from tillroll.session import written

# Dimensions in a block, and most vectors in a chunk; codes of 16 bits must tell them apart.
WIDTH, CHUNK = 2, 1 << 15
# Largest size of a component: squared distances then fit in 64 bits.
LARGEST = 1 << 27


def encode(vectors: np.ndarray, width: int = WIDTH) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct subvectors of each block, and `codes[vector, block]`."""
    books, codes = [], []
    for start in range(0, vectors.shape[1], width):
        block = vectors[:, start : start + width]
        key = block[:, 0]
        for column in block.T[1:]:
            _, key = np.unique(key, return_inverse=True)
            key = key * (1 + np.ptp(column)) + column - column.min()
        _, at, code = np.unique(key, return_index=True, return_inverse=True)
        books.append(block[at])
        codes.append(code)
    return books, np.stack(codes, 1)


def nearest(books: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and the squared distance to it."""
    total, start = np.zeros((len(codes), len(centroids)), np.int64), 0
    for book, code in zip(books, codes.T, strict=True):
        part = centroids[:, start : start + book.shape[1]]
        total += ((book[:, None, :] - part[None, :, :]) ** 2).sum(2)[code]
        start += book.shape[1]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(codes)), cluster]


def sums(books: list[np.ndarray], codes: np.ndarray, cluster: np.ndarray, k: int) -> np.ndarray:
    """The sum of the vectors of each cluster, in Python's integers."""
    out = []
    for book, code in zip(books, codes.T, strict=True):
        held = np.bincount(cluster * len(book) + code, minlength=k * len(book)).reshape(k, len(book))
        out.append(held @ book)
    return np.concatenate(out, 1)


def _chunks(batches, dims: int, size: int):
    """(ids, vectors) of at most `size` rows at a time."""
    held, n = [], 0
    for batch in batches:
        for part in slices(batch, min(size, 4096)):
            if n + part.num_rows > size:
                yield _joined(held, dims)
                held, n = [], 0
            held.append(part)
            n += part.num_rows
    if n:
        yield _joined(held, dims)


def _joined(batches: list[pa.RecordBatch], dims: int):
    table = pa.Table.from_batches(batches)
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table["whole"].chunks])
    return table["vec_id"].combine_chunks(), flat.reshape(-1, dims)


def _store(dims: int, width: int, chunk: int):
    """Chunks with their dictionaries: `ids`, `sizes` of the dictionaries, all their `subvectors` and all `codes`, as 16-bit integers."""

    def store(batches):
        for ids, vectors in _chunks(batches, dims, chunk):
            books, codes = encode(vectors, width)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            sizes, flat = pa.array([len(b) for b in books], pa.int32()), pa.array(np.concatenate([b.reshape(-1) for b in books]))
            columns = [one(ids), one(sizes), one(flat), pa.array([codes.astype("<u2").tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "sizes", "subvectors", "codes"])

    return store


def _stored(batches, dims: int, width: int):
    """(ids, dictionaries, codes) of each stored chunk."""
    widths = [min(width, dims - start) for start in range(0, dims, width)]
    for batch in batches:
        for row in range(batch.num_rows):
            ids, sizes, flat = (batch[name][row].values for name in ("ids", "sizes", "subvectors"))
            cuts = np.cumsum(sizes.to_numpy() * np.array(widths))[:-1]
            books = [b.reshape(-1, w) for b, w in zip(np.split(flat.to_numpy(), cuts), widths, strict=True)]
            yield ids, books, np.frombuffer(batch["codes"][row].as_py(), "<u2").astype(np.int64).reshape(-1, len(widths))


def _moved(chunks: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean, or as before where it is empty."""
    k, dims = centroids.shape

    def add(batches):
        total, count = np.zeros((k, dims), object), np.zeros(k, np.int64)
        for _, books, codes in _stored(batches, dims, width):
            cluster, _ = nearest(books, codes, centroids)
            total += sums(books, codes, cluster, k)
            count += np.bincount(cluster, minlength=k)
        place = np.arange(k * dims)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place // dims, pa.int32()), pa.array(place % dims, pa.int32()), pa.array([str(x) for x in total.reshape(-1)]), pa.array(np.repeat(count, dims))],
            ["cluster", "dim", "total", "n"],
        )

    parts = chunks.mapInArrow(add, "cluster int, dim int, total string, n bigint")
    parts = parts.groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for x in parts.where("n > 0").collect():  # one row for each component of a centroid
        moved[x.cluster, x.dim] = int(x.total) // x.n
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: str = "1", width: int = WIDTH,
                    chunk: int = CHUNK) -> DataFrame:
    """`vec_id, cluster, distance, cluster_inertia, inertia, centroid`: each vector's cluster after `rounds` rounds.

    A component x of `embedding` counts as the integer floor(scale * x). The
    centroids start as the `k` vectors with the smallest SHA-256 of
    `<seed>:<vec_id>`; if there are fewer vectors, there are fewer clusters.
    `distance` is squared, `cluster_inertia` its sum over the cluster, `inertia`
    that over all, and `centroid` the cluster's centre.

    Vectors that are null, have another number of components than `dims`, or
    hold a null, a NaN, an infinity or a component of which the integer is
    beyond 2^27 (its distances may not fit in 64 bits) are left out. Repeated
    rows count each. Rows without an id are assigned, but start no centroid.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    whole = vectors.where(F.size("embedding") == dims).select(F.col("vec_id").cast("bigint").alias("vec_id"), scaled.alias("scaled"))
    whole = whole.where(F.forall("scaled", lambda x: F.coalesce((x >= -LARGEST) & (x < LARGEST), F.lit(False))))
    whole = whole.select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("bigint")).alias("whole"))

    first = whole.where("vec_id is not null").withColumn("order", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
    centroids = np.array([x.whole for x in first.orderBy("order", "whole").limit(k).collect()], np.int64).reshape(-1, dims)
    schema = "vec_id bigint, cluster int, distance bigint"
    if not len(centroids):
        return whole.limit(0).selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "whole as centroid")

    chunks = written(whole.mapInArrow(_store(dims, width, chunk), "ids array<bigint>, sizes array<int>, subvectors array<bigint>, codes binary"), "subvectors")
    for _ in range(rounds):
        centroids = _moved(chunks, centroids, width)

    def assign(batches):
        for ids, books, codes in _stored(batches, dims, width):
            cluster, distance = nearest(books, codes, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = written(chunks.mapInArrow(assign, schema), "assigned")
    inertia = {x.cluster: int(x.total) for x in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), c.tolist()) for i, c in enumerate(centroids)]
    named = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

