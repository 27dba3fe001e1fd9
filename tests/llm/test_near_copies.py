"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from llm.samples import SCHEMA, documents, odd_documents, prose

from tillroll.llm import near_copies


def plain_sets(texts, words=3):
    out = []
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        tokens = [w for w in re.split("[\x20\x09-\x0d]+", lowered) if w]
        runs = {tuple(tokens[i : i + words]) for i in range(len(tokens) - words + 1)}
        out.append(runs or ({tuple(tokens)} if tokens else set()))
    return out


def plain_groups(ids, sets, percent=85):
    group = {i: i for i in ids}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in range(len(ids)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(ids[a]), root(ids[b])))
                group[y] = x
    return {i: root(i) for i in ids}


def variants():
    """Made-up texts with copies at all degrees of likeness, in chains and in one large family."""
    r, texts = random.Random(2), []
    for seed in range(25):
        words = prose(seed, 150).split(" ")
        for _ in range(6):
            texts.append(" ".join(words))
            words = [("x%d" % r.randint(0, 999)) if r.random() < 0.025 else w for w in words]
    family = prose(77, 120).split(" ")
    texts += [" ".join("y%d" % r.randint(0, 99) if r.random() < 0.03 else w for w in family) for _ in range(80)]
    return texts


@pytest.mark.parametrize("block", [2048, 16])
def test_groups_equal_those_of_all_pairs(spark, block):
    texts = [*variants(), None, "", " ", "one", "ONE", "two words", "Two Words", "a b c", "a b c", "ä B c", "Ä b c"]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in near_copies.near_copies(docs, words=3, percent=85, block=block).collect()}
    sets = plain_sets(texts)
    want = plain_groups(list(range(len(texts))), sets)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = near_copies.near_copies(docs).collect()
    assert len(rows) == docs.count()
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)] * 2
    assert near_copies.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketch_bins_agree_as_often_as_the_sets_are_alike():
    r = np.random.default_rng(5)
    agree = []
    for _ in range(200):
        pool = r.integers(0, 2**48, 130).astype(np.uint64)
        a, b = np.unique(pool[:115]), np.unique(pool[15:])
        agree.append((near_copies.sketch(a, 100) == near_copies.sketch(b, 100)).mean())
    assert abs(np.mean(agree) - 100 / 130) < 0.01
    assert len(near_copies.sketch(np.array([5], np.uint64), 100)) == 100


def test_word_hashes_do_not_depend_on_the_parts_of_a_text(monkeypatch):
    texts = [prose(1, 400), "", " \n", "a B  c", "a\x0bb " * 50, "é " + prose(2, 30)]
    owners, hashes = near_copies.word_hashes(texts)
    for part in (40, 100, 5000):
        monkeypatch.setattr(near_copies, "PART", part)
        again = near_copies.word_hashes(texts)
        assert (again[0] == owners).all() and (again[1] == hashes).all()
    # A word longer than a part has one hash, wherever it stands.
    monkeypatch.setattr(near_copies, "PART", 10)
    owners, hashes = near_copies.word_hashes(["a abcdefghijkl b", "ABCDEFGHIJKL", "b " * 9 + "abcdefghijkl"])
    assert owners.tolist() == [0] * 3 + [1] + [2] * 10
    assert hashes[1] == hashes[3] == hashes[-1] and hashes[2] == hashes[4]
