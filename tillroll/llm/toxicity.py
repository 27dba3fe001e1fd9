"""Toxicity of texts from character n-grams.

A text's features are the n-grams of characters that it holds, however often.
Each is scaled by its naive Bayes log-count ratio: how much likelier toxic
texts hold it than clean ones. A logistic regression weighs the scaled
features. The model is fitted on a bounded sample of the labelled rows and is
an array of fixed size; scoring is one pass over the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import freeing, keyed_texts, slices, texts_of

# Lengths of the n-grams, and the buckets (a power of two) that they are hashed to.
SIZES, BUCKETS = (4, 6), 1 << 20


def _grams(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(part number, bucket) of every n-gram."""
    sizes = np.array([len(x) for x in parts])
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(parts), dtype=np.int32), sizes)
    owners, buckets = [np.zeros(0, np.int32)], [np.zeros(0, np.uint32)]
    with np.errstate(over="ignore"):
        for n in SIZES:
            if len(codes) < n:
                continue
            h = np.full(len(codes) - n + 1, n, np.uint32)
            for i in range(n):
                h = (h ^ codes[i : len(codes) - n + 1 + i]) * np.uint32(0x01000193)
                h ^= h >> np.uint32(15)
            whole = owner[: len(h)] == owner[n - 1 :]
            owners.append(owner[: len(h)][whole])
            buckets.append((h * np.uint32(0x85EBCA6B) >> np.uint32(12))[whole])
    return np.concatenate(owners), np.concatenate(buckets)


def held(texts: list[str], weights: np.ndarray, room: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of the n-grams whose weight isn't 0, each once; letter case and the kind of white space make no difference.

    About `room` characters are worked on at a time. Longer texts are cut into
    parts that overlap, so that no n-gram is lost.
    """
    found, numbers, parts, size = [np.zeros(0, np.int64)], [], [], 0

    def add():
        owners, buckets = _grams(parts)
        some = weights[buckets] != 0
        found.append(np.unique(np.array(numbers, np.int64)[owners[some]] * BUCKETS + buckets[some]))

    for i, text in enumerate(texts):
        text = " " + " ".join(text.lower().split()) + " "
        for start in range(0, len(text), room):
            numbers.append(i)
            parts.append(text[start : start + room + max(SIZES) - 1])
            size += len(parts[-1])
            if size >= room:
                add()
                numbers, parts, size = [], [], 0
    if parts:
        add()
    pairs = np.unique(np.concatenate(found))
    return pairs // BUCKETS, pairs % BUCKETS


class Model:
    """A weight for each bucket, log-count ratio included, and a constant."""

    def __init__(self, weights: np.ndarray, constant: float):
        self.weights, self.constant = weights, constant

    def score(self, texts: list[str]) -> np.ndarray:
        rows, columns = held(texts, self.weights)
        z = self.constant + np.bincount(rows, self.weights[columns], len(texts))
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))

    @staticmethod
    def fit(texts: list[str], toxic: np.ndarray, share: float, least: float = 4.0, steps: int = 300) -> Model:
        """`share`: how much of all labelled rows is toxic, as the sample may hold more of them.

        N-grams whose ratio lies within `least` standard errors of none are left out.
        """
        if not len(texts) or toxic.all() or not toxic.any():
            return Model(np.zeros(BUCKETS, np.float32), 40.0 if len(texts) and toxic.all() else -40.0)
        counts = np.zeros((2, BUCKETS))
        for start in range(0, len(texts), 256):
            rows, columns = held(texts[start : start + 256], np.ones(BUCKETS, np.int8))
            for label in (0, 1):
                counts[label] += np.bincount(columns[toxic[start + rows] == label], minlength=BUCKETS)
        clean, bad = counts + 0.5
        ratio = np.log(bad / (toxic.sum() + 1)) - np.log(clean / ((1 - toxic).sum() + 1))
        ratio[np.abs(ratio) < least * np.sqrt(1 / bad + 1 / clean)] = 0
        parts = []
        for start in range(0, len(texts), 256):
            rows, columns = held(texts[start : start + 256], ratio)
            parts.append(((rows + start).astype(np.int32), columns.astype(np.int32)))
        rows, columns = (np.concatenate(x) for x in zip(*parts, strict=True))
        used, columns = np.unique(columns, return_inverse=True)
        columns = columns.astype(np.int32)
        x, n = ratio[used][columns].astype(np.float32), len(texts)
        # Each label counts as much as among all labelled rows.
        weight = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean())) / n
        w, b = np.zeros(len(used)), np.log(share / (1 - share))
        speed_w, speed_b = np.zeros(len(used)), 1e-8
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(b + np.bincount(rows, w[columns] * x, n), -40, 40)))
            error = (p - toxic) * weight
            slope = np.bincount(columns, error[rows] * x, len(used)) + 1e-5 * w
            speed_w += slope**2
            speed_b += error.sum() ** 2
            w -= 0.1 * slope / np.sqrt(speed_w + 1e-12)
            b -= 0.1 * error.sum() / np.sqrt(speed_b)
        weights = np.zeros(BUCKETS, np.float32)
        weights[used] = w * ratio[used]
        return Model(weights, float(b))


def fit_model(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> Model:
    """A model from `labels` (doc_id, toxic 0 or 1; null labels don't count) and the texts they belong to.

    About `sample` rows of each label are used at most, chosen by a hash of
    the key; so what reaches the driver is bounded whatever the tables hold.
    """
    labels = labels.select(F.col("doc_id").alias("_key"), F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1) & F.col("_key").isNotNull())
    found = dict(labels.groupBy("toxic").count().collect())
    total = sum(found.values())
    if not total:
        return Model.fit([], np.zeros(0), 0)
    chance = F.when(F.col("toxic") == 1, sample / max(found.get(1, 0), 1)).otherwise(sample / max(found.get(0, 0), 1))
    chosen = labels.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < chance * 1_000_000).limit(3 * sample)
    # The chosen labels are bounded by the sample, so they can go to every executor and the texts stay in place.
    rows = keyed_texts(docs).join(F.broadcast(chosen), F.col("doc_id") == F.col("_key")).select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: r.doc_id)
    return Model.fit([r.text or "" for r in rows], np.array([r.toxic for r in rows]), found.get(1, 0) / total)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """`doc_id, score` (0 to 1) of each whole text; null reads as empty, null keys and repeated rows pass through."""
    weights, constant = model.weights, model.constant

    def score(batches):
        own = Model(weights, constant)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(own.score(texts_of(part.column(1))))], ["doc_id", "score"])

    return keyed_texts(docs).mapInArrow(freeing(score), "doc_id bigint, score double")


def without_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores below `limit`."""
    at = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(model.score(texts_of(part.column(at))) < limit))

    return docs.mapInArrow(freeing(keep), docs.schema)
