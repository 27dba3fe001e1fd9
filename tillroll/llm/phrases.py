"""Collocations: phrases whose words stand together far more often than apart.

Words become symbols (a hash of language and word), and phrases are counted one
word longer at a time, as pairs of a phrase and the word after it. The most
frequent phrases and words are ranked, and the pairs of ranks form a square that
is split into tiles. A tile that many pairs fall into is counted by direct
address in a dense table; of the others, pairs are sorted and runs counted.
Pairs found often enough are ranked anew as the phrases of the next length.

Every task counts its own pairs first; only sums are shuffled. A phrase can only
be frequent if the phrases in it are, so a bit map of fixed size of the frequent
ones, sent to all tasks, keeps most rare pairs from being counted at all.
"""

from __future__ import annotations

import hashlib
import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.pieces import slices, texts_of
from tillroll.session import written

LONGEST = 4
# Phrases and words with a rank, and the ranks on a tile's edge.
RANKED, TILE = 4096, 1024
# Pairs in a tile, for each of its cells, from which a block's pairs are counted by direct address.
DENSE = 1 / 16
# Bits in the map of frequent phrases.
BITS = 1 << 25
# Characters of text counted at a time.
BLOCK = 1 << 22

# No phrase goes beyond one of these.
_BREAK = re.compile(r"[.,;:!?\n\x0b\f\r]")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def joined(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The symbol of a phrase with one more word."""
    with np.errstate(over="ignore"):
        return mix(phrase * _FACTOR + word)


class Words:
    """The words of many texts, in order: `symbol`, `piece` (equal for neighbours that nothing separates), and where each stands."""

    def __init__(self, texts: list[str], langs: list[str]):
        lowered = [text.encode("utf-8", "replace").lower() for text in texts]
        self.data = b"\n" + b"\n".join(lowered) + b"\n"
        letters = np.frombuffer(self.data, np.uint8)
        kind = np.zeros(256, np.uint8)  # 1: between words, 2: between pieces, too
        kind[[9, 32]] = 1
        kind[[*b".,;:!?", 10, 11, 12, 13]] = 2
        kinds = kind[letters]
        gap = kinds > 0
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kinds == 2, dtype=np.int32)[self.starts]
        bounds = np.cumsum([0, *(len(x) + 1 for x in lowered)])
        text = np.searchsorted(bounds, self.starts, "right") - 1
        self.names = list(dict.fromkeys(langs))
        number = {name: i for i, name in enumerate(self.names)}
        self.lang = np.array([number[name] for name in langs], np.int64)[text]
        self.symbol = self._hashed(letters)

    def _hashed(self, letters: np.ndarray) -> np.ndarray:
        """A hash of the language and letters of each word, from eight letters at a time."""
        sizes = self.ends - self.starts
        langs = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in self.names]
        out = mix(np.array(langs, np.uint64)[self.lang] ^ sizes.astype(np.uint64))
        eights = np.lib.stride_tricks.sliding_window_view(np.concatenate([letters, np.zeros(8, np.uint8)]), 8)
        left, at = np.arange(len(sizes)), 0
        while len(left):
            part = np.ascontiguousarray(eights[self.starts[left] + at]).view("<u8").reshape(-1)
            over = np.maximum(8 - (sizes[left] - at), 0).astype(np.uint64) * np.uint64(8)
            part = (part << over) >> over  # without the letters of the next word
            with np.errstate(over="ignore"):
                out[left] = mix((out[left] ^ part) * _FACTOR + np.uint64(at + 1))
            at += 8
            left = left[sizes[left] > at]
        return out

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].decode()


def _parts(text: str):
    """The text, cut between phrases into parts of about `BLOCK` characters."""
    start = 0
    while len(text) - start > BLOCK and (cut := _BREAK.search(text, start + BLOCK)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def blocks(batches):
    """Words of about `BLOCK` characters of text at a time."""
    texts, langs, size = [], [], 0
    for batch in batches:
        for part in slices(batch):
            for text, lang in zip(texts_of(part["text"]), part["lang"].to_pylist(), strict=True):
                for piece in _parts(text):
                    if texts and size + len(piece) > BLOCK:
                        yield Words(texts, langs)
                        texts, langs, size = [], [], 0
                    texts.append(piece)
                    langs.append(lang)
                    size += len(piece)
    if texts:
        yield Words(texts, langs)


def _count_words(batches):
    for words in blocks(batches):
        symbols, first, n = np.unique(words.symbol, return_index=True, return_counts=True)
        columns = [symbols.view(np.int64), [words.names[i] for i in words.lang[first]], [words.word(i) for i in first], n]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)], ["symbol", "lang", "word", "n"])


class Frequent:
    """What tasks know of the frequent phrases of one length: a bit for each, and the ranks of the most frequent ones."""

    def __init__(self, table: DataFrame):
        at = F.pmod("symbol", F.lit(BITS))
        bit = F.expr(f"bit_or(shiftleft(1L, cast(pmod(symbol, {BITS}) % 64 as int)))")
        held = table.groupBy(F.floor(at / 64).alias("place")).agg(bit.alias("bits")).toArrow()
        bits = np.zeros(BITS // 64, np.int64)
        bits[held["place"].to_numpy()] = held["bits"].to_numpy()
        self.bits = bits.view(np.uint8)
        top = table.orderBy(F.desc("n"), "symbol").limit(RANKED).select("symbol").toArrow()
        self.top = top["symbol"].to_numpy().view(np.uint64)
        # A rank is found by the last bits of a symbol; of two with the same, the more frequent one keeps its rank.
        self.slots = np.full(1 << 18, -1, np.int32)
        self.slots[self.top[::-1] & np.uint64(len(self.slots) - 1)] = np.arange(len(self.top), dtype=np.int32)[::-1]

    def maybe(self, symbols: np.ndarray) -> np.ndarray:
        """True for all frequent phrases and a few others."""
        at = symbols & np.uint64(BITS - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def rank(self, symbols: np.ndarray) -> np.ndarray:
        """Ranks from 0, or -1."""
        found = self.slots[symbols & np.uint64(len(self.slots) - 1)]
        return np.where((found >= 0) & (self.top[found] == symbols), found, -1) if len(self.top) else found


class PairCounts:
    """Counts of (phrase, word) pairs, by direct address in dense tiles and by sorting in the others."""

    def __init__(self, phrases: Frequent, words: Frequent):
        self.phrases, self.words = phrases, words
        self.tiles: dict[int, np.ndarray] = {}

    def add(self, phrase: np.ndarray, word: np.ndarray):
        """Count pairs; returns `phrase, word, n` of those that no dense tile takes."""
        a, b = self.phrases.rank(phrase), self.words.rank(word)
        edge = RANKED // TILE
        tile = np.where((a >= 0) & (b >= 0), a // TILE * edge + b // TILE, edge * edge)
        sizes = np.bincount(tile, minlength=edge * edge + 1)
        rest = tile == edge * edge
        for t in range(edge * edge):
            if t in self.tiles or sizes[t] >= TILE * TILE * DENSE:
                mine = tile == t
                held = np.bincount(a[mine] % TILE * TILE + b[mine] % TILE, minlength=TILE * TILE)
                self.tiles[t] = self.tiles.get(t, 0) + held
            elif sizes[t]:
                rest |= tile == t
        return counted(phrase[rest], word[rest], np.ones(int(rest.sum()), np.int64))

    def dense(self):
        """`phrase, word, n` from the dense tiles."""
        for t, counts in self.tiles.items():
            cells = np.flatnonzero(counts)
            row, column = divmod(t, RANKED // TILE)
            yield self.phrases.top[row * TILE + cells // TILE], self.words.top[column * TILE + cells % TILE], counts[cells]


def counted(phrase: np.ndarray, word: np.ndarray, n: np.ndarray):
    """Equal pairs added up, by sorting."""
    order = np.argsort(joined(phrase, word), kind="stable")
    phrase, word, n = phrase[order], word[order], n[order]
    new = np.ones(len(n), bool)
    new[1:] = (phrase[1:] != phrase[:-1]) | (word[1:] != word[:-1])
    at = np.flatnonzero(new)
    return phrase[at], word[at], np.add.reduceat(n, at) if len(at) else n


def _count_pairs(known):
    """Count the phrases one word longer than the longest in `known` (a broadcast list by length)."""

    def count(batches):
        frequent = known.value
        pairs = PairCounts(frequent[-1], frequent[0])
        batch = lambda p, w, n: pa.RecordBatch.from_arrays([p.view(np.int64), w.view(np.int64), n], ["phrase", "word", "n"])
        for words in blocks(batches):
            # `phrase[i]` ends with word i and has only frequent parts where `good[i]`.
            phrase, good = words.symbol, frequent[0].maybe(words.symbol)
            for size in range(2, len(frequent) + 1):
                phrase, good = _longer(words, phrase, good, size)
                good[good] = frequent[size - 1].maybe(phrase[good])
            before = phrase
            _, good = _longer(words, phrase, good, len(frequent) + 1)
            at = np.flatnonzero(good)
            yield batch(*pairs.add(before[at - 1], words.symbol[at]))
        for found in pairs.dense():
            yield batch(*found)

    return count


def _longer(words: Words, phrase: np.ndarray, good: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of `size` words that end with each word, from those one word shorter, and whether both parts are frequent."""
    out, fits = np.zeros_like(phrase), np.zeros(len(phrase), bool)
    if len(phrase) >= size:
        out[1:] = joined(phrase[:-1], words.symbol[1:])
        fits[size - 1 :] = words.piece[size - 1 :] == words.piece[: 1 - size]
        fits[1:] &= good[:-1] & good[1:]
    return out, fits


def _named(batches):
    for batch in batches:
        symbol = joined(batch["phrase"].to_numpy().view(np.uint64), batch["word"].to_numpy().view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(symbol.view(np.int64)), *batch.columns], ["symbol", *batch.schema.names])


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """(`lang, n` for all words of a language; `lang, size, words, a` for each phrase found at least `least` times).

    `words` holds the phrase's words. Words end at spaces and tabs, phrases also
    at `.,;:!?` and line ends; A to Z count as a to z. A null language is `und`,
    a null text empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    counts = docs.mapInArrow(_count_words, "symbol bigint, lang string, word string, n bigint")
    counts = written(counts.groupBy("symbol", "lang", "word").agg(F.sum("n").alias("n")), "words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    level = counts.where(F.col("n") >= least).select("symbol", "lang", F.array("word").alias("words"), "n")
    level = written(level, "phrases")
    single = level.select(F.col("symbol").alias("word"), F.col("words").alias("last"))
    levels, known = [level], []
    for _ in range(2, longest + 1):
        known.append(Frequent(level))
        sent = spark.sparkContext.broadcast(known)
        pairs = docs.mapInArrow(_count_pairs(sent), "phrase bigint, word bigint, n bigint")
        pairs = pairs.groupBy("phrase", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        pairs = pairs.mapInArrow(_named, "symbol bigint, phrase bigint, word bigint, n bigint")
        before = level.select(F.col("symbol").alias("phrase"), "lang", "words")
        level = pairs.join(before, "phrase").join(single, "word").select("symbol", "lang", F.concat("words", "last").alias("words"), "n")
        level = written(level, "phrases")
        levels.append(level)
    return totals, reduce(DataFrame.unionByName, levels).select("lang", F.size("words").alias("size"), "words", F.col("n").alias("a"))


def collocations(docs: DataFrame, least: int = 30, longest: int = LONGEST, covered: int = 80, top: int | None = 2000) -> DataFrame:
    """`lang, rank, phrase, a, l, r, n, score`: the phrases of each language that hold together best.

    A phrase of two to `longest` words that is found a >= `least` times scores
    floor(2000000 * a / (l + r)), where l and r count its two parts at the cut
    that gives the lowest score, the first of equal ones. A phrase is left out
    if `covered` hundredths of its occurrences or more lie in one longer
    phrase. `n` counts all words of the language. The first `top` of each
    language are returned, all if it is None; ties go to the more frequent
    phrase, then to the smaller one.
    """
    totals, phrases = frequent_phrases(docs, least, longest)
    phrases = written(phrases, "counted")
    long = phrases.where("size > 1")

    # Both parts of each cut are frequent, too, so their counts are at hand.
    cut = long.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    count = lambda name: phrases.select("lang", F.col("words").alias(name), F.col("a").alias(name[0]))
    cut = cut.withColumn("left", F.slice("words", F.lit(1), F.col("cut"))).withColumn("right", F.slice("words", F.col("cut") + 1, F.size("words")))
    cut = cut.join(count("left"), ["lang", "left"]).join(count("right"), ["lang", "right"])
    score = F.expr("cast(2000000 as decimal(38, 0)) * a div (cast(l as decimal(20, 0)) + r)")
    scored = cut.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    # Of each longer phrase, all phrases in it of two words or more.
    inner = long.where("size > 2").select("lang", "words", "size", F.col("a").alias("outer"), F.explode(F.expr("sequence(2, size - 1)")).alias("part"))
    inner = inner.select("lang", "words", "outer", "part", F.explode(F.expr("sequence(1, size - part + 1)")).alias("start"))
    inner = inner.groupBy("lang", F.slice("words", F.col("start"), F.col("part")).alias("words")).agg(F.max("outer").alias("outer"))
    kept = scored.join(inner, ["lang", "words"], "left")
    hundred = F.lit(100).cast("decimal(3,0)")
    kept = kept.where(F.col("outer").isNull() | (hundred * F.col("outer") < F.lit(covered).cast("decimal(3,0)") * F.col("a")))
    kept = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "best.l", "best.r", "best.score")

    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    if top is not None:  # the first of every part of a language, so that no task sorts all of it
        part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
        kept = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
