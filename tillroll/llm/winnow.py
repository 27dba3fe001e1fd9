"""Document fingerprints by winnowing.

A rolling hash covers every run of `GRAM` characters. Of each `WINDOW` hashes
in a row the smallest is chosen, the rightmost of equal ones, and kept with its
position. Texts that share a passage of at least GRAM + WINDOW - 1 characters
therefore share a chosen hash, wherever the passage stands in each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import keyed_texts, slices, texts_of

# Characters in a gram, and hashes in a window (both powers of two); short, so that short texts can share hashes too.
GRAM, WINDOW = 8, 8
_BLOCK = 1 << 22


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The chosen 32-bit hashes and their positions, in ascending position.

    A text shorter than a gram is one gram; an empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    chosen = []
    with np.errstate(over="ignore"):
        for start in range(0, max(1, len(codes) - GRAM - WINDOW + 2), _BLOCK):
            h = codes[start : start + _BLOCK + GRAM + WINDOW - 2].astype(np.uint64) + np.uint64(1)
            h = np.pad(h, (0, max(0, GRAM - len(h))))  # so that a short text's one gram holds all of its characters
            h *= np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
            span, factor = 1, 0xBF58476D1CE4E5B9
            while span < GRAM and len(h) > span:
                h = h[:-span] * np.uint64(factor) + h[span:]
                span, factor = span * 2, factor * factor % 2**64
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
            # With the position counted down in the low half, the smallest number is the rightmost of the smallest hashes.
            h = (h >> np.uint64(32) << np.uint64(32)) + (np.uint64(0xFFFFFFFF - start) - np.arange(len(h), dtype=np.uint64))
            if len(h) <= WINDOW:
                h = h.min(keepdims=True)
            span = 1
            while span < WINDOW and len(h) > span:
                h = np.minimum(h[:-span], h[span:])
                span *= 2
            chosen.append(h[np.flatnonzero(h[1:] != h[:-1]) + 1])
            chosen.insert(-1, h[:1])
    found = np.concatenate(chosen)
    found = found[np.flatnonzero(np.diff(found, prepend=~found[:1]))]
    return (found >> np.uint64(32)).astype(np.uint32), 0xFFFFFFFF - (found & np.uint64(0xFFFFFFFF)).astype(np.int64)


def written(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as text: `hash@position`, the hash in hexadecimal, separated by commas."""
    return ",".join([f"{h:08x}@{p}" for h, p in zip(hashes.tolist(), positions.tolist(), strict=True)])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes over all hashes of two fingerprints; 1 for two empty ones."""
    a, b = set(a.tolist()), set(b.tolist())
    return len(a & b) / len(a | b) if a or b else 1.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """`doc_id, fingerprint` of each whole text (null: empty, with an empty fingerprint)."""

    def make(batches):
        for batch in batches:
            for part in slices(batch):
                prints = [written(*winnow(text)) for text in texts_of(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    return keyed_texts(docs).mapInArrow(make, "doc_id bigint, fingerprint string")


def in_order_with_next(docs: DataFrame, use, schema: str) -> DataFrame:
    """`use(pairs)` on ascending runs of documents; it gets ((key, text), (next key, next text)) and yields record batches.

    After the last document comes the first with a key. Rows without a key
    come before all others. The table is cut into key ranges that each begin
    with a document of the table; that document also goes to the range before,
    so no range needs another one.
    """
    spark = docs.sparkSession
    docs = keyed_texts(docs)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit(i / parts) for i in range(parts)))
    first, starts = docs.select(F.min("doc_id"), F.percentile_approx("doc_id", shares, 20 * parts)).first()
    starts = np.unique(np.array([first, *starts] if first is not None else [0], np.int64))

    def deal(batches):
        for batch in batches:
            keys = batch.column(0).to_pylist()
            known = np.array([starts[0] if k is None else k for k in keys], np.int64)
            part = np.searchsorted(starts, known, "right") - 1
            again = np.flatnonzero((starts[part] == known) & np.array([k is not None for k in keys], bool))
            for rows, to, last in ((np.arange(len(keys)), part, False), (again, (part[again] - 1) % len(starts), True)):
                some = batch.take(pa.array(rows))
                more = [pa.array(to.astype(np.int32)), pa.array(np.full(len(rows), last))]
                yield pa.RecordBatch.from_arrays([*some.columns, *more], ["doc_id", "text", "part", "last"])

    def run(batches):
        def pairs():
            before = None
            for batch in batches:
                for row in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), batch.column(3).to_pylist(), strict=True):
                    if before and not before[2]:
                        yield before[:2], row[:2]
                    before = row

        yield from use(pairs())

    dealt = docs.mapInArrow(deal, "doc_id bigint, text string, part int, last boolean")
    return dealt.repartitionById(len(starts), "part").sortWithinPartitions("last", "doc_id").mapInArrow(run, schema)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of an edited text and of the next document.

    The edited text has its second half (the smaller, of an odd number of
    characters) replaced by as much of the start of the next document. Columns:
    `doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited,
    near_next`; the last two are likenesses from 0 to 1. Null texts read as
    empty; of repeated keys any may come first.
    """
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(pairs):
        rows, size, known = [], 0, None
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        for (key, text), (_, after) in pairs:
            own, following = known or winnow(text), winnow(after)
            half = len(text) // 2
            edited = text[: len(text) - half] + after[:half]
            changed = winnow(edited)
            near = likeness(own[0], changed[0]), likeness(own[0], following[0])
            rows.append((key, len(text), edited, written(*own), written(*changed), *near))
            known, size = following, size + len(text)
            if len(rows) == 256 or size > 1 << 22:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    schema = "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order_with_next(docs, compare, schema)
