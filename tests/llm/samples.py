"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, ids string, n_tokens int, start string"

ODD_TEXTS = [
    None, "", " ", "\n", "a", "  a  b \n c\n\n d ", "x" * 3000, "word " * 4000, "é" * 900 + " Σας ΟΔΟΣ İstanbul",
    "a<|endoftext|>b <|startoftext|>", "a b  c \x1c d\x85e", "don't   'S we'll 12345 ½ ﬁ\ttab\r\n", "e ́ ́x", "日本語 テキスト。",
    " lead", "trail \n", "a \tb", "a\n b", "two\nlines.", "🙂🙂 ok🙂", "same text", "same text",
]


def prose(seed: int, words: int) -> str:
    """Made-up sentences of syllables."""
    r = random.Random(seed)
    syllables = ["an", "the", "er", "ou", "st", "in", "li", "qua", "zor", "bel", "mi", "ra"]
    return " ".join("".join(r.choices(syllables, k=r.randint(1, 4))) + r.choice(["", "", "", ",", ".", ".\n"]) for _ in range(words))


def documents(spark, texts):
    """Rows with ascending ids, and columns whose names clash with those that operators add."""
    rows = [(i, text, None, "x", 7, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_documents(spark):
    """Odd texts, a shared passage, a repeated row and two rows without a key."""
    passage = prose(1, 800)
    texts = [*ODD_TEXTS, passage, prose(2, 300) + passage + prose(3, 50), passage + " end"]
    more = spark.createDataFrame([(None, "no key", None, "x", 7, None)] * 2 + [(4, "a", None, "x", 7, None)], SCHEMA)
    return documents(spark, texts).unionByName(more)
