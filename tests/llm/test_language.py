"""Word counts, base scores and the hidden Markov model against plain versions."""

from __future__ import annotations

import itertools
from collections import Counter
from math import log10

import numpy as np
import pytest
from llm.samples import SCHEMA, documents, prose
from pyspark.sql import functions as F

from tillroll.llm import language


def test_forward_recursion_sums_over_all_paths():
    r = np.random.default_rng(0)
    part = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(r.random(shape))
    chain = language.Chain(part(2), part(2, 2), part(2, 5).T)
    seen = [np.array([0, 3, 4, 1]), np.array([2]), np.array([1, 1])]
    for text, got in zip(seen, chain.score(seen)):
        total = 0.0
        for path in itertools.product(range(2), repeat=len(text)):
            p = chain.start[path[0]] * chain.symbols[text[0], path[0]]
            for (a, b), x in zip(itertools.pairwise(path), text[1:]):
                p *= chain.step[a, b] * chain.symbols[x, b]
            total += p
        assert got == pytest.approx(log10(total))


def plain_expect(chain, text):
    """Forward and backward probabilities of one short sequence, not scaled."""
    ahead, back = [chain.start * chain.symbols[text[0]]], [np.ones(len(chain.start))]
    for x in text[1:]:
        ahead.append(ahead[-1] @ chain.step * chain.symbols[x])
    for x in text[:0:-1]:
        back.insert(0, chain.step @ (chain.symbols[x] * back[0]))
    total, symbols = ahead[-1].sum(), np.zeros_like(chain.symbols)
    for x, a, b in zip(text, ahead, back):
        symbols[x] += a * b / total
    steps = sum((np.outer(a, chain.symbols[x] * b) * chain.step / total for a, x, b in zip(ahead, text[1:], back[1:])), np.zeros_like(chain.step))
    return ahead[0] * back[0] / total, steps, symbols


@pytest.mark.parametrize("stretch", [1, 4, 5, 256])
def test_expected_counts_equal_a_plain_recursion_over_whole_texts(monkeypatch, stretch):
    monkeypatch.setattr(language, "STRETCH", stretch)
    r = np.random.default_rng(1)
    part = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(r.random(shape))
    chain = language.Chain(part(3), part(3, 3), part(3, 6).T)
    texts = [r.integers(0, 6, n) for n in (1, 4, 5, 20, 13, 2, 1, 8)]
    want = [sum(x) for x in zip(*(plain_expect(chain, t) for t in texts))]
    for got, plain in zip(chain.expect(texts), want):
        assert np.allclose(got, plain)


def test_a_training_round_equals_a_plain_one(spark):
    r = np.random.default_rng(2)
    texts = [r.integers(0, 6, n).astype("<u2") for n in (*range(1, 40), 700)]
    counts = np.bincount(np.concatenate(texts), minlength=6) + 0.01
    rows = spark.createDataFrame([(bytearray(t.tobytes()),) for t in texts], "ids binary").repartition(5)
    before, after = (language.train(rows, counts, 2, rounds) for rounds in (1, 2))
    starts, steps, symbols = (sum(x) for x in zip(*(before.expect([t]) for t in texts)))
    plain = symbols + 20 * (counts / counts.sum())[:, None]
    assert np.allclose(after.start, (starts + 1) / (starts + 1).sum()) and np.allclose(after.symbols, plain / plain.sum(0))
    assert np.allclose(after.step, (steps + 1) / (steps + 1).sum(1, keepdims=True))


def test_scores_equal_plain_counts_and_the_model_beats_them(spark):
    other = lambda i: prose(i, 90).replace("a", "o").replace("e", "u")
    texts = [prose(i, 90) if i % 2 else other(i) for i in range(160)] + [None, "", "Never seen BEFORE"]
    docs = documents(spark, texts)
    rows = language.score_texts(docs, F.col("doc_id") % 4 == 2, words=300, states=2).collect()
    assert len(rows) == len(texts)
    split = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for i, x in enumerate(split) if i % 4 != 2 for w in x)
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        x = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(x), sum(w in counts for w in x), n)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (n + v + 1)) for w in x))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_empty_table(spark):
    assert language.score_texts(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0
