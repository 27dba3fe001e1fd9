"""Phrases against counting and scoring them in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from samples import ODD_TEXTS
from tillroll.llm import phrases
from tillroll.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top, covered=80):
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                count[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, held in count.items():
        found = []
        outer = Counter()
        for p, a in held.items():
            if a >= least:
                for size in range(2, len(p)):
                    for i in range(len(p) - size + 1):
                        outer[p[i : i + size]] = max(outer[p[i : i + size]], a)
        for p, a in held.items():
            if len(p) > 1 and a >= least and not 100 * outer[p] >= covered * a:
                score, _, left, right = min((2000000 * a // (held[p[:k]] + held[p[k:]]), k, held[p[:k]], held[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def texts(seed, n):
    r = random.Random(seed)
    words = ["the", "of", "mill", "Stream", "é", "É", "red mug", "as soon as", "on the one hand", "a\x1cb", "extraordinarily", "extraordinarilz", "日本"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", " ? "]
    return ["".join(r.choice(words) + r.choice(ends) for _ in range(r.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("top", [2000, 25])
def test_equals_plain_counting(spark, top):
    rows = [(t, lang) for lang, seed in (("en", 1), ("de", 2), (None, 3)) for t in texts(seed, 80)]
    rows += [(t, "odd") for t in ODD_TEXTS if t is None or len(t) < 5000] + [("", "empty"), ("alone", "one")]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, word string, n int").repartition(3)
    got = collocations(table, least=5, top=top)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, top)


class Ranks:
    """Ranks of the numbers from 0 up; larger ones have none."""

    def __init__(self, size):
        self.top = np.arange(size, dtype=np.uint64)

    def rank(self, symbols):
        return np.where(symbols < len(self.top), symbols.astype(np.int64), -1)


def test_dense_and_sorted_tiles_count_every_pair(monkeypatch):
    monkeypatch.setattr(phrases, "TILE", 4)
    monkeypatch.setattr(phrases, "RANKED", 12)
    monkeypatch.setattr(phrases, "DENSE", 2)
    r = np.random.default_rng(1)
    counts, pairs, found = phrases.PairCounts(Ranks(11), Ranks(12)), Counter(), Counter()
    for _ in range(5):
        a, b = (r.geometric(0.2, 150).astype(np.uint64) for _ in "ab")
        pairs.update(zip(a.tolist(), b.tolist(), strict=True))
        for p, w, n in zip(*counts.add(a, b), strict=True):
            found[int(p), int(w)] += int(n)
    assert 0 < len(counts.tiles) < 9 and found
    for part in counts.dense():
        for p, w, n in zip(*part, strict=True):
            found[int(p), int(w)] += int(n)
    assert found == pairs


def test_long_texts_are_cut_between_phrases(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 50)
    rows = texts(5, 40)
    batch = pa.RecordBatch.from_pydict({"text": rows, "lang": ["en"] * len(rows)})
    parts = list(phrases.blocks([batch]))
    cut = [[w.word(i) for i in range(len(w.starts))] for w in parts]
    assert len(parts) > 40
    assert sum(cut, []) == [word for t in rows for word in re.findall(r"[^\x20\x09.,;:!?\x0a-\x0d]+", t.translate(LOWER))]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
