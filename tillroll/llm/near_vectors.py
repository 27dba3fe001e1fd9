"""Near-duplicate vectors by a pruned graph over overlapping clusters.

Equal vectors count as one from the start. The others of a label are dealt to
the clusters of their nearest centres, so clusters overlap. In each cluster a
vector is joined to those within range, but not to one that lies nearer to
another neighbour: a path of shorter steps leads there. The lists of all clusters
are united, and following them from any vector reaches everything linked to it.

So links lie within the groups that the graph connects, and each group is
compared on its own, outwards from its medoid. Vectors within half the range of it
are all linked to each other and only need counting: a group of near copies takes
time in proportion to its size, not to its pairs. All others are verified in double
precision, in blocks of bounded size. At last a sample of vectors is compared with
all rows of their label, and labels where links are missing become one cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_groups
from tillroll.session import written

# Vectors in a block, and blocks that a cluster should fill.
BLOCK, FILLED = 2048, 4
# Clusters of a vector; vectors drawn at most to choose centres from, and to audit; the least share of links to find.
OVERLAP, DRAWN, AUDITED, RECALL = 4, 32_768, 4096, 0.995
_MEMBER = "key string, id bigint, copies bigint, vector array<double>, core boolean"


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    x = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    # Scaled first, so that squares of very large or small numbers stay finite.
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _half_range(least: float) -> float:
    """The cosine of half the angle whose cosine is `least`, a little more than that to be safe from rounding."""
    return float(np.sqrt((1 + least) / 2)) + 1e-9


def pruned(near: np.ndarray, others: np.ndarray) -> list[int]:
    """Which of the unit vectors `others` to keep as neighbours, given their cosines `near` with a vector."""
    left, kept = np.argsort(-near, kind="stable"), []
    while len(left):
        best = left[0]
        kept.append(int(best))
        left = left[1:]
        left = left[others[left] @ others[best] <= near[left]]
    return kept


def far_apart(x: np.ndarray, n: int) -> np.ndarray:
    """`n` of the unit vectors `x`, each chosen as far from those before it as can be; fewer if the rest are near copies."""
    chosen, near = [0], x @ x[0]
    while len(chosen) < n and near.min() < 0.9:
        chosen.append(int(near.argmin()))
        near = np.maximum(near, x @ x[chosen[-1]])
    return x[chosen]


def _centres(classes: DataFrame, sizes: dict[str, int]) -> dict[str, np.ndarray]:
    """Centres for each label that fills more clusters than a vector is dealt to, chosen from a sample of bounded size."""
    wanted = {space: -(-n * OVERLAP // (FILLED * BLOCK)) for space, n in sizes.items()}
    wanted = {space: k for space, k in wanted.items() if k > OVERLAP**2}
    if not wanted:
        return {}
    chance = min(1.0, 16 * OVERLAP / (FILLED * BLOCK), DRAWN / sum(sizes.values()))
    drawn = classes.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) < int(chance * (1 << 30))).select("space", "id", "vector")
    found: dict[str, list] = {}
    for row in sorted(drawn.collect(), key=lambda r: r.id):
        found.setdefault(row.space, []).append(row.vector)
    return {space: far_apart(_unit(pa.array(found[space])), k) for space, k in wanted.items() if space in found}


def _dealt(classes: DataFrame, centres: dict[str, np.ndarray], least: float) -> DataFrame:
    """The vectors in the clusters of their nearest centres; a label without centres is one cluster."""
    half = _half_range(least)

    def deal(batches):
        for batch in batches:
            spaces = np.array(batch.column(0).to_pylist(), object)
            rows, keys, core = [], [], []
            for space in set(spaces):
                at = np.flatnonzero(spaces == space)
                if space not in centres:
                    rows, keys, core = [*rows, *at], [*keys, *[space] * len(at)], [*core, *[False] * len(at)]
                    continue
                near = _unit(batch.column(3).take(pa.array(at))) @ centres[space].T
                for c in np.argsort(-near, axis=1, kind="stable")[:, :OVERLAP].T:
                    rows, keys = [*rows, *at], [*keys, *(f"{space}:{i}" for i in c)]
                    core += (near[np.arange(len(at)), c] >= half).tolist()
            some = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *some.columns[1:], pa.array(core, pa.bool_())], ["key", "id", "copies", "vector", "core"])

    return classes.select("space", "id", "copies", "vector").mapInArrow(deal, _MEMBER)


def _blocks(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members in pairs of blocks `x <= y`, of which `x` never holds the core; and the core's members with their sum of copies and smallest id."""
    sizes = members.groupBy("key").agg(F.count_if("core").alias("inner"), F.count_if(~F.col("core")).alias("outer"), F.sum(F.when(F.col("core"), F.col("copies"))).alias("all"), F.min(F.when(F.col("core"), F.col("id"))).alias("hub"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK)
    sizes = written(sizes.select("key", blocks("inner").alias("inner"), blocks("outer").alias("outer"), "all", "hub"), "cluster-sizes")
    placed = members.join(sizes, "key")
    core = placed.where("core").select("key", "id", "copies", "all", "hub")
    own = F.when(F.col("core"), F.col("outer") + F.pmod(F.xxhash64("id"), F.col("inner"))).otherwise(F.pmod(F.xxhash64("id"), F.col("outer")))
    # The core's blocks only meet the outer ones.
    last = F.when(F.col("core"), F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    own, last = (F.when(F.col("outer") > 0, value) for value in (own, last))
    placed = placed.where("outer > 0").select("key", "id", "copies", "vector", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("other"))
    return placed.select("key", "id", "copies", "vector", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")), core


def _near(group: pa.Table, least: float):
    """Each few rows of the first block, and which of the second are within range of them."""
    own, first, second = group["own"].to_numpy(), group["x"][0].as_py(), group["y"][0].as_py()
    x, a, b = _unit(group["vector"]), np.flatnonzero(own == first), np.flatnonzero(own == second)
    for at in range(0, len(a), 256):
        some = a[at : at + 256]
        cosines = x[some] @ x[b].T
        yield x, some, b, cosines, (cosines >= least) & (some[:, None] != b)


def _adjacency(members: DataFrame, least: float) -> DataFrame:
    """`id, next`: the neighbours of each vector in all its clusters."""

    def prune(group: pa.Table) -> pa.Table:
        ids, found, lists = group["id"].to_numpy(), [], []
        for x, some, b, cosines, near in _near(group, least):
            for i in np.flatnonzero(near.any(1)):
                at = np.flatnonzero(near[i])
                found.append(ids[some[i]])
                lists.append(ids[b[at[pruned(cosines[i, at], x[b[at]])]]])
        return pa.table({"id": pa.array(found, pa.int64()), "next": pa.array(lists, pa.list_(pa.int64()))})

    pairs, core = _blocks(members)
    lists = pairs.groupBy("key", "x", "y").applyInArrow(prune, "id bigint, next array<bigint>")
    return lists.select("id", F.explode("next").alias("next")).union(core.select("id", "hub"))


def _with_core(members: DataFrame, least: float) -> DataFrame:
    """Groups of more than a block, with their members within half the range of the medoid marked as core."""
    half = _half_range(least)

    def add(batches):
        for batch in batches:
            keys = np.array(batch.column(0).to_pylist(), object)
            found = sorted(set(keys))
            sums = [_unit(batch.column(3).take(pa.array(np.flatnonzero(keys == key)))).sum(0) for key in found]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(sums, pa.list_(pa.float64()))], ["key", "total"])

    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    large = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK).select("key", F.lit(True).alias("large"))
    large = written(large, "large-groups")
    if large.isEmpty():
        return members
    rows = written(members.join(large, "key", "left"), "groups")
    names = ["key", "id", "copies", "vector", "core"]
    some = rows.where("large").select(names)
    total = some.mapInArrow(add, "key string, total array<double>")
    at = total.select("key", F.posexplode("total").alias("i", "value")).groupBy("key", "i").agg(F.sum("value").alias("value"))
    middle = at.groupBy("key").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "value"))), lambda s: s["value"]).alias("middle"))  # one number a dimension
    cosine = lambda a, b: dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))
    medoid = some.join(middle, "key").groupBy("key").agg(F.max_by("vector", F.struct(cosine("vector", "middle"), -F.col("id"))).alias("medoid"))
    marked = some.join(medoid, "key").withColumn("core", F.coalesce(cosine("vector", "medoid") >= half, F.lit(False))).select(names)
    return marked.union(rows.where("large is null").select(names))


def _counted(members: DataFrame, least: float) -> DataFrame:
    """`id, others`: how many other vectors of its group are within range of each, copies included."""

    def count(group: pa.Table) -> pa.Table:
        ids, copies, others = group["id"].to_numpy(), group["copies"].to_numpy(), np.zeros(group.num_rows, np.int64)
        for _, some, b, _, near in _near(group, least):
            others[some] += near @ copies[b]
            if group["x"][0] != group["y"][0]:
                others[b] += copies[some] @ near
        return pa.table({"id": ids, "others": others})

    pairs, core = _blocks(_with_core(members, least))
    found = pairs.groupBy("key", "x", "y").applyInArrow(count, "id bigint, others bigint")
    return found.union(core.select("id", F.col("all") - F.col("copies"))).groupBy("id").agg(F.sum("others").alias("others"))


def _missing(classes: DataFrame, counted: DataFrame, least: float) -> dict[str, float]:
    """The share of links found for a sample of each label's vectors, where it is below `RECALL`."""
    n = classes.count()
    drawn = classes.where(F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1 << 30)) < int(min(1.0, AUDITED / max(n, 1)) * (1 << 30)))
    sample: dict[str, list] = {}
    for row in drawn.join(counted, "id", "left").select("space", "id", "vector", F.coalesce("others", F.lit(0)).alias("others")).collect():
        sample.setdefault(row.space, []).append(row)
    queries = {space: (np.array([r.id for r in rows]), _unit(pa.array([r.vector for r in rows]))) for space, rows in sample.items()}

    def scan(batches):
        for batch in batches:
            spaces, ids, copies = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            found: dict[str, int] = {}
            for space in set(spaces) & queries.keys():
                at = np.flatnonzero(spaces == space)
                near = (_unit(batch.column(3).take(pa.array(at))) @ queries[space][1].T >= least) & (ids[at][:, None] != queries[space][0])
                found[space] = int(copies[at] @ near.sum(1))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["space", "links"])

    real = classes.select("space", "id", "copies", "vector").mapInArrow(scan, "space string, links bigint").groupBy("space").agg(F.sum("links").alias("links"))
    shares = {r.space: sum(x.others for x in sample[r.space]) / r.links for r in real.where("links > 0").collect()}
    return {space: share for space, share in shares.items() if share < RECALL}


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """`vec_id, n_links, component_id, kept` for each row of `vec_id, embedding, label`.

    Vectors are linked if their labels are equal and their cosine is at least
    `least`. A group is named after its smallest id, and that vector is kept.
    Null labels, and vectors that are null, zero or hold null or non-finite
    numbers, link with nothing, as do rows without an id (kept, null group).
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    fine = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    valid = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", fine) & F.exists("vector", lambda v: v != 0)
    rows = rows.withColumn("same", F.when(valid, F.sha2(F.concat_ws(",", "label", F.col("vector").cast("array<string>")), 256)))
    classes = rows.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label"))
    classes = written(classes.withColumn("space", F.concat_ws(":", F.size("vector"), "label")), "vectors")
    sizes = {r.space: r["count"] for r in classes.groupBy("space").count().collect()}  # one row a label
    centres = _centres(classes, sizes)
    while True:
        lists = written(_adjacency(written(_dealt(classes, centres, least), "clusters"), least), "neighbours")
        groups = written(connected_groups(lists).toDF("id", "group"), "groups")
        members = classes.join(groups, "id").select(F.concat_ws(":", "group", "space").alias("key"), "id", "copies", "vector", F.lit(False).alias("core"))
        counted = written(_counted(members, least), "links")
        missing = _missing(classes, counted, least) if centres else {}
        if not centres.keys() & missing.keys():
            break
        centres = {space: c for space, c in centres.items() if space not in missing}
    named = classes.select("same", "id", "copies").join(counted, "id", "left").join(groups, "id", "left")
    named = named.select("same", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "id").alias("component_id"))
    # Rows without a class stay out of the join.
    out = rows.where("same is not null").select("vec_id", "same").join(named, "same").select("vec_id", "n_links", "component_id")
    out = out.union(rows.where("same is null").select("vec_id", F.lit(0), "vec_id"))
    return out.select("vec_id", F.col("n_links").cast("bigint").alias("n_links"), "component_id", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
