"""Token ids on disk in shards, each with an index that finds a document by key in constant time.

A shard is one Parquet row: the ids of consecutive documents as raw integers,
and an index over their keys. The index is a minimal perfect hash: it maps the
n keys of the shard to the numbers 0 to n-1 without storing them. A stored
fingerprint of each key tells other keys apart. Spark writes and commits the
rows, so shards can lie in any store that Spark reaches and a lost executor
leaves nothing half written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.pieces import PieceEncoder, freeing, keyed_texts, once_per_worker, slices, texts_of

# One row a shard. part and start: the writing task, and the ids it wrote before; the shard's first and last key let
# Parquet skip other shards; keys: one for each document, in order; offsets: where each document's ids begin, then the end.
SHARD_COLUMNS = (
    "part int, start bigint, n_ids bigint, first_key bigint, last_key bigint, keys array<bigint>, offsets array<bigint>, "
    "levels array<binary>, fingerprints array<bigint>, records array<bigint>, width int, ids binary"
)


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes; different keys never share one."""
    with np.errstate(over="ignore"):
        h = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        return h ^ (h >> np.uint64(31))


class PerfectHash:
    """Numbers 0 to n-1 for n different keys.

    A level is a bit array. Keys that are alone at their bit are settled there,
    the others go on to the next, smaller level. A key's number is the count of
    set bits before its own.
    """

    def __init__(self, levels: list[bytes]):
        self.bits = [np.unpackbits(np.frombuffer(x, np.uint8)) for x in levels]
        ends = np.cumsum([0, *(int(x.sum()) for x in self.bits)])
        self.before = [np.cumsum(x) - x + first for x, first in zip(self.bits, ends, strict=False)]

    @staticmethod
    def build(keys: np.ndarray) -> list[bytes]:
        levels = []
        while len(keys):
            size = 8 * (len(keys) // 5 + 1)
            at = (_mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            keys = keys[~alone[at]]
        return levels

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1, or any number, for a key that was not among those built from."""
        out = np.full(len(keys), -1, np.int64)
        for level, (bits, before) in enumerate(zip(self.bits, self.before, strict=True)):
            at = (_mix(keys, level) % np.uint64(len(bits))).astype(np.int64)
            hit = (out < 0) & (bits[at] == 1)
            out[hit] = before[at[hit]]
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype(np.int64)


def make_shard(part: int, start: int, keys: list[int | None], ids: list[bytes], width: int) -> tuple:
    """A row of SHARD_COLUMNS of documents in ascending key order, null keys first."""
    known = np.array([k for k in keys if k is not None], np.int64)
    distinct, first = np.unique(known, return_index=True)
    levels = PerfectHash.build(distinct)
    at = PerfectHash(levels).find(distinct)
    prints, records = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
    prints[at], records[at] = _fingerprints(distinct), first + len(keys) - len(known)
    offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
    raw = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes()
    lowest, highest = (int(known[0]), int(known[-1])) if len(known) else (None, None)
    return (part, start, int(offsets[-1]), lowest, highest, keys, offsets.tolist(), levels, prints.tolist(), records.tolist(), width, raw)


class Shard:
    """A shard that was read, giving the ids of single documents."""

    def __init__(self, row: dict):
        self.row, self.keys, self.offsets = row, row["keys"], row["offsets"]
        self.hash = PerfectHash(row["levels"])
        self.prints, self.records = (np.array(row[x], np.int64) for x in ("fingerprints", "records"))
        self.ids = np.frombuffer(row["ids"], f"<u{row['width']}")

    def record(self, i: int) -> np.ndarray:
        return self.ids[self.offsets[i] : self.offsets[i + 1]]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's first record, -1 for keys that the shard doesn't hold."""
        if not len(self.records):
            return np.full(len(keys), -1)
        at = self.hash.find(keys)
        return np.where((at >= 0) & (self.prints[at] == _fingerprints(keys)), self.records[at], -1)

    def documents(self):
        """(key, start, ids) of every document; repeated keys follow one another, null keys come first."""
        keyless = sum(k is None for k in self.keys)
        yield from ((None, self.offsets[i], self.record(i)) for i in range(keyless))
        distinct = np.unique(np.array(self.keys[keyless:], np.int64))
        for key, i in zip(distinct.tolist(), self.find(distinct).tolist(), strict=True):
            while i < len(self.keys) and self.keys[i] == key:
                yield key, self.offsets[i], self.record(i)
                i += 1


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int, shard_ids: int = 1 << 18) -> None:
    """Encode every whole text, append the end id, and write shards of about `shard_ids` ids in ascending key order.

    `folder` must be new and in a store that all executors share. A null text
    reads as empty (the end id alone); null keys come first and repeated keys
    one after another; a document is never divided, however long. An empty
    table gives a folder without shards.
    """
    end = end_id.to_bytes(4, "little")
    names = [x.split()[0] for x in SHARD_COLUMNS.split(", ")]
    kinds = [pa.int32(), *[pa.int64()] * 4, *[pa.list_(pa.int64())] * 2, pa.list_(pa.binary()), *[pa.list_(pa.int64())] * 2, pa.int32(), pa.binary()]
    schema = pa.schema(zip(names, kinds, strict=True))

    def write(batches):
        encoder = once_per_worker(PieceEncoder, tokenizer)
        largest = max(end_id, encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1)
        part, width = TaskContext.get().partitionId(), 2 if largest < 1 << 16 else 4
        start, held, keys, ids = 0, 0, [], []

        def shard():
            columns = [[x] for x in make_shard(part, start, keys, ids, width)]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], schema=schema)

        for batch in batches:
            for some in slices(batch):
                for key, found in zip(some.column(0).to_pylist(), encoder.encode(texts_of(some.column(1))), strict=True):
                    keys.append(key)
                    ids.append(found + end)
                    held += len(found) // 4 + 1
                    if held >= shard_ids:
                        yield shard()
                        start, held, keys, ids = start + held, 0, [], []
        if keys:
            yield shard()

    ordered = keyed_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Small row groups: readers hold one at a time.
    ordered.mapInArrow(freeing(write), SHARD_COLUMNS).write.option("parquet.block.size", 32 << 20).parquet(folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """`doc_id, start, ids` of every document: `start` counts the ids of all documents before it.

    Ids are little-endian unsigned 32-bit integers. Each document is found through its shard's index.
    """
    shards = spark.read.schema(SHARD_COLUMNS).parquet(folder)
    # One row for each task that wrote: small enough to order in one place and to send to every executor.
    parts = shards.groupBy(F.col("part").alias("_part")).agg(F.sum("n_ids").alias("_n"))
    parts = parts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("before"))
    shards = shards.join(F.broadcast(parts), F.col("part") == F.col("_part")).withColumn("start", F.col("start") + F.col("before"))

    def read(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = [(k, row["start"] + at, ids.astype("<u4").tobytes()) for k, at, ids in Shard(row).documents()]
                for j in range(0, len(found), 256):
                    columns = zip(zip(*found[j : j + 256], strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in columns], ["doc_id", "start", "ids"])

    return shards.drop("_part", "before").mapInArrow(freeing(read), "doc_id bigint, start bigint, ids binary")


def fetch(spark: SparkSession, folder: str, key: int) -> list[int] | None:
    """The ids of one document (the first, if the key is repeated), or None. Reads only shards whose key range fits."""
    rows = spark.read.schema(SHARD_COLUMNS).parquet(folder).where(F.lit(key).between(F.col("first_key"), F.col("last_key")))
    for row in rows.orderBy("part", "start").toLocalIterator():
        shard = Shard(row.asDict())
        if (i := int(shard.find(np.array([key]))[0])) >= 0:
            return shard.record(i).tolist()
    return None
