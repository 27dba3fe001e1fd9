"""Near-duplicate documents by word shingles, from sketches to exact links.

1. Each text becomes the set of its word triples. Texts with equal sets form
   one class, and only one of them goes on.
2. A sketch of fixed size is made of each set: in the first round every triple
   is thrown into one of the bins, where the smallest hash stays. Rounds go on
   for bins still empty, and from a certain round on each bin in turn takes
   the smallest of all, so that every bin gets filled. Two sets agree in a bin
   with a probability equal to their similarity.
3. Sketches that agree in all bins of a band meet in a bucket. There the full
   sets decide. Walking from each set to those not reached yet finds the linked
   groups of a bucket without listing its pairs.
4. The links that the walks used are joined to groups over all buckets. A few
   bands go first: later buckets within one group need no comparison.
"""

from __future__ import annotations

import hashlib
import re
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import freeing, keyed_texts, slices, texts_of
from tillroll.operators.components import connected_groups
from tillroll.session import written

# Bins in a band, and how often two sets just alike enough may miss each other in all bands.
ROWS, MISSED = 5, 1e-5
# Bands whose buckets are compared first.
EARLY = 3
# Sets that one task compares at once; larger buckets are compared block by block.
BLOCK = 2048
# Letters of text turned into word hashes at a time.
PART = 1 << 18
_GAP = re.compile(rb"[ \t-\r]+")


def mix(h: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every word; words are cut at ASCII white space, and A to Z count as a to z.

    About `PART` letters are worked on at a time. A longer word is hashed alone.
    """
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    numbers, parts, size = [], [], 0

    def add():
        owner, hashes = _hashed(parts)
        owners.append(np.array(numbers, np.int64)[owner])
        found.append(hashes)

    for i, text in enumerate(texts):
        for part in _parts(text.encode("utf-8", "replace").lower()):
            if parts and size + len(part) > PART:
                add()
                numbers, parts, size = [], [], 0
            word = part[_last_word(part) :] if len(part) > PART else b""
            numbers.append(i)
            parts.append(part[: len(part) - len(word)] if len(word) > PART else part)
            size += len(parts[-1])
            if len(word) > PART:
                add()
                numbers, parts, size = [], [], 0
                owners.append(np.array([i]))
                found.append(np.frombuffer(hashlib.blake2b(word, digest_size=8).digest(), np.uint64))
    if parts:
        add()
    return np.concatenate(owners), np.concatenate(found)


def _parts(text: bytes):
    """The text, cut at white space into parts that end with the word in which they reach `PART` letters."""
    start = 0
    while len(text) - start > PART and (gap := _GAP.search(text, start + PART)):
        yield text[start : gap.start()]
        start = gap.end()
    yield text[start:]


def _last_word(text: bytes) -> int:
    """Where the last word starts."""
    return 1 + max(text.rfind(gap) for gap in (b" ", b"\t", b"\n", b"\x0b", b"\f", b"\r"))


def _hashed(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(part number, hash) of every word."""
    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sizes = ends - starts
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(sizes.max()), 0x9E3779B97F4A7C15, np.uint64))
        letters = data[~gap].astype(np.uint64)
        first = np.cumsum(sizes) - sizes
        place = np.arange(len(letters)) - np.repeat(first, sizes)
        sums = np.add.reduceat((letters + np.uint64(1)) * powers[place], first)
        hashes = mix(sums + sizes.astype(np.uint64))
    bounds = np.cumsum([0, *(len(x) + 1 for x in parts)])
    return np.searchsorted(bounds, starts, "right") - 1, hashes


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Each text's distinct runs of `words` words as sorted 48-bit hashes; of fewer words, all together are one run."""
    owner, h = word_hashes(texts)
    counts = np.bincount(owner, minlength=len(texts))
    ends = np.cumsum(counts)
    with np.errstate(over="ignore"):
        runs = np.zeros(len(h), np.uint64)
        for i in range(words):
            runs *= np.uint64(0x9E3779B97F4A7C15)
            # Beyond the last word of a text stands a zero, so short texts differ from the starts of others.
            inside = owner[i:] == owner[: max(len(h) - i, 0)]
            runs[: len(inside)] += np.where(inside, h[i:], np.uint64(0))
            runs = mix(runs + np.uint64(i + 1))
    runs >>= np.uint64(16)
    kept = np.maximum(counts - words + 1, np.minimum(counts, 1))
    return [np.unique(runs[end - n : end - n + k]) for end, n, k in zip(ends, counts, kept, strict=True)]


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The similarity sketch of a set that isn't empty."""
    out, empty = np.full(bins, np.iinfo(np.uint64).max), True
    turn = 0
    while empty:
        with np.errstate(over="ignore"):
            h = mix(shingles + np.uint64(turn + 1) * np.uint64(0xD6E8FEB86659FD93))
        # The round stands in the top bits: what an earlier round put in a bin stays.
        value = (h >> np.uint64(16)) | np.uint64(turn << 48)
        if turn < bins:
            np.minimum.at(out, (h % np.uint64(bins)).astype(np.int64), value)
        else:
            out[turn - bins] = min(out[turn - bins], value.min())
        turn += 1
        empty = (out == np.iinfo(np.uint64).max).any()
    return out


def band_hashes(values: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One number for each band; different bands never meet but by chance."""
    with np.errstate(over="ignore"):
        out = np.arange(1, bands + 1, dtype=np.uint64)
        for column in values.reshape(bands, rows).T:
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out.view(np.int64)


def packed(shingles: np.ndarray) -> bytes:
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(data: list[bytes]) -> np.ndarray:
    six = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 6)
    return np.pad(six, ((0, 0), (0, 2))).reshape(-1).view("<u8")


def walk(ids: np.ndarray, sets: list[bytes], percent: int) -> list[tuple[int, int]]:
    """(first, other) for all sets to which a chain of similar ones leads from the first; full sets decide each step."""
    sizes = np.array([len(x) // 6 for x in sets])
    _, shingles = np.unique(unpacked(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mine = [shingles[a : a + n] for a, n in zip(starts, sizes, strict=True)]
    # The sets not reached yet, and their shingles side by side.
    left = np.arange(len(ids))
    owner, held = np.repeat(left, sizes), shingles
    flag = np.zeros(int(shingles.max()) + 1, bool)
    links, queue = [], []
    while len(left):
        if queue:
            at = queue.pop()
        else:
            at = first = int(left[0])
            left = left[1:]
            keep = owner != at
            owner, held = owner[keep], held[keep]
        if not len(left):
            break
        flag[mine[at]] = True
        shared = np.bincount(owner[flag[held]], minlength=len(ids))[left]
        flag[mine[at]] = False
        near = 100 * shared >= percent * (sizes[left] + sizes[at] - shared)
        if near.any():
            found = left[near]
            links += [(int(ids[first]), int(ids[x])) for x in found]
            queue += found.tolist()
            left = left[~near]
            reached = np.zeros(len(ids), bool)
            reached[found] = True
            keep = ~reached[owner]
            owner, held = owner[keep], held[keep]
    return links


def maybe_among(rows: DataFrame, chosen: DataFrame, bits: int = 1 << 24) -> DataFrame:
    """The rows whose `doc_id` may be among those of `chosen`: all that are, and a few others.

    A key marks one of `bits` bits; so what every executor gets has at most
    bits / 64 rows, and most rows without a partner are never shuffled.
    """
    at = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    word, bit = F.shiftright(at, 6), at.bitwiseAND(63).cast("int")
    marks = chosen.select(word.alias("_word"), F.expr("1L").alias("_one"), bit.alias("_bit"))
    marks = marks.groupBy("_word").agg(F.expr("bit_or(shiftleft(_one, _bit))").alias("_marks"))
    return rows.join(F.broadcast(marks), word == F.col("_word")).where(F.getbit("_marks", bit) == 1).select(rows.columns)


def bucket_links(docs: DataFrame, members: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """`a, b`: links that join all similar sets which meet in a bucket of `members` (first, bucket, group).

    Buckets whose members all have the same group already are left out. Full
    sets are made anew from the texts that take part, which costs less than to
    store those of all texts.
    """
    # Bands often gather the very same documents; one bucket of each such lot is enough.
    lots = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("first").alias("least"),
        F.sum(F.xxhash64("first").cast("decimal(38,0)")).alias("sum"),
        (F.min("group") < F.max("group")).alias("open"),
    )
    lots = lots.where("open").groupBy("n", "least", "sum").agg(F.min("bucket").alias("bucket"))
    chosen = members.join(lots.select("bucket", F.ceil(F.col("n") / block).alias("blocks")), "bucket")
    # Of a bucket in several blocks, any two blocks meet in one task.
    own = F.pmod(F.xxhash64("first"), F.col("blocks"))
    chosen = chosen.select("first", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    chosen = chosen.select(F.col("first").alias("doc_id"), "bucket", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    chosen = written(chosen, "lots")

    def sets(batches):
        for batch in batches:
            for part in slices(batch):
                found = [packed(x) for x in shingle_sets(texts_of(part.column(1)), words)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    def links(group: pa.Table) -> pa.Table:
        # A repeated key would bring its set twice; one is enough.
        _, at = np.unique(group["doc_id"].to_numpy(), return_index=True)
        group = group.take(at)
        found = walk(group["doc_id"].to_numpy(), group["shingles"].to_pylist(), percent) if len(at) > 1 else []
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    texts = maybe_among(keyed_texts(docs), chosen).mapInArrow(freeing(sets), "doc_id bigint, shingles binary")
    return chosen.join(texts, "doc_id").groupBy("bucket", "x", "y").applyInArrow(links, "a bigint, b bigint")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, rows: int = ROWS, block: int = BLOCK) -> DataFrame:
    """`doc_id, n_shingles, component_id, kept`: groups of documents linked, directly or not, by similar word runs.

    Two documents are linked if their sets of `words`-word runs have an
    intersection of at least `percent` hundredths of their union. The group is
    named after its smallest key, and that document is kept. A text without
    words has an empty set and is linked with nothing, its own group. Repeated
    rows are copies of each other. A row without a key is linked with nothing;
    it is kept and its group is null.
    """
    spark = docs.sparkSession
    bands = ceil(log(MISSED) / log(1 - (percent / 100) ** rows)) if percent < 100 else 1
    schema = "doc_id bigint, n_shingles bigint, same binary, bands array<bigint>"

    def sketches(batches):
        for batch in batches:
            for part in slices(batch):
                found = shingle_sets(texts_of(part.column(1)), words)
                columns = [
                    part.column(0),
                    pa.array([len(x) for x in found], pa.int64()),
                    pa.array([hashlib.blake2b(packed(x), digest_size=16).digest() if len(x) else None for x in found], pa.binary()),
                    pa.array([band_hashes(sketch(x, bands * rows), bands, rows) if len(x) else None for x in found], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "same", "bands"])

    table = written(keyed_texts(docs).mapInArrow(freeing(sketches), schema), "sketches")
    keyed = table.where(F.col("doc_id").isNotNull() & F.col("same").isNotNull())
    classes = keyed.groupBy("same").agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"))
    members = written(classes.select("first", F.posexplode("bands").alias("band", "bucket")), "buckets")
    # A few bands find most links. In the others, a bucket whose members are all linked with the same text adds none.
    early = members.where(F.col("band") < EARLY).withColumn("group", F.col("first"))
    links = written(bucket_links(docs, early, words, percent, block), "links")
    known = links.union(links.select("a", "a")).groupBy(F.col("b").alias("first")).agg(F.min("a").alias("group"))
    late = members.where(F.col("band") >= EARLY).join(known, "first", "left")
    late = late.select("first", "bucket", F.coalesce("group", "first").alias("group"))
    groups = connected_groups(links.union(bucket_links(docs, late, words, percent, block))).withColumnRenamed("node", "first")
    named = classes.select("same", "first").join(groups, "first", "left")
    named = named.select("same", F.coalesce("group", "first").alias("component_id"))
    out = table.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("same")).alias("same")).join(named, "same", "left")
    return out.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("same").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
