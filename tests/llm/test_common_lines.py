"""Dropped lines against counting them in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from samples import documents, odd_documents, prose
from tillroll.llm.common_lines import LineRuns, drop_common_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(SPACE).translate(LOWER)


def plain(texts, least, shortest):
    texts = [t or "" for t in texts]
    held = Counter(k for t in texts for k in {key(line) for line in t.split("\n")} if len(k) >= shortest)
    out = []
    for t in texts:
        lines = t.split("\n")
        kept = [line for line in lines if held[key(line)] < least]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("least, shortest, batches", [(3, 1, 8), (2, 5, 3)])
def test_drops_what_plain_counting_drops(spark, least, shortest, batches):
    r = random.Random(3)
    shared = [prose(i, 4).replace("\n", " ") for i in range(30)] + ["É", "é", "", " ", "Terms\x0b", "\tterms", "TERMS \r"]
    texts = ["\n".join(r.choices(shared, k=r.randint(0, 9)) + [prose(100 + i, 3)]) for i in range(60)]
    texts += [texts[0]] * 4 + [None, "", "\n", "\n\n", "terms"]
    got = drop_common_lines(documents(spark, texts), least, shortest, batches)
    assert [tuple(x)[1:] for x in sorted(got.collect())] == plain(texts, least, shortest)


def test_odd_and_repeated_rows_are_documents_of_their_own(spark):
    docs = odd_documents(spark)
    rows = docs.collect()
    want = plain([x.text for x in rows], 2, 1)
    got = drop_common_lines(docs, least=2).collect()
    name = lambda x: (x[0] is None, x[0] or 0, x[1:])
    assert sorted(map(tuple, got), key=name) == sorted(((x.doc_id, *w) for x, w in zip(rows, want, strict=True)), key=name)


def test_runs_stay_few_and_counts_add_up(spark):
    runs = LineRuns(least=4, runs_a_level=2)
    for n in range(1, 8):
        runs.add(spark.range(n).selectExpr("id as a", "0L as b"))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    # Hash 0 is in all seven batches, hash 3 in the last four.
    assert sorted(x.a for x in runs.common().collect()) == [0, 1, 2, 3]


def test_empty_table(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0
