"""Counting greedy word pieces in one pass over each word, without building the pieces.

A word's pieces are the longest vocabulary entry at its start, then again the
longest at the start of the rest. Tried literally, that reads parts of the
word many times. Here the vocabulary is a trie whose nodes know, for the case
that no longer match is possible, how many pieces are then settled and which
node stands for what remains. Every character is read once.
"""

from __future__ import annotations

import base64
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.pieces import keyed_texts, once_per_worker, slices, texts_of

# Words as runs of letters, digits and underscores; every other visible character is a word by itself.
_WORDS = re.compile(r"\w+|[^\w\s]")


class PieceCounter:
    """Greedy longest-match piece counts of words over two vocabularies: pieces that start a word, and the others."""

    def __init__(self, starts: set[bytes], others: set[bytes]):
        # Node 0 begins a word, node 1 begins any later piece.
        self.next: list[dict[int, int]] = [{}, {}]
        whole = [False, False]
        for root, pieces in ((0, starts), (1, others)):
            for piece in pieces:
                node = root
                for byte in piece:
                    if byte not in self.next[node]:
                        self.next[node][byte] = len(self.next)
                        self.next.append({})
                        whole.append(False)
                    node = self.next[node][byte]
                whole[node] = node > 1
        # Where to go on if a node has no fitting child (-1: the word can't be split), and the pieces settled by that.
        self.fail, self.settled = [-1] * len(self.next), [0] * len(self.next)
        queue = deque((root, byte, node) for root in (0, 1) for byte, node in self.next[root].items())
        while queue:
            parent, byte, node = queue.popleft()
            if whole[node]:
                self.fail[node], self.settled[node] = 1, 1
            else:
                to, n = self.fail[parent], self.settled[parent]
                while to >= 0 and byte not in self.next[to]:
                    to, n = self.fail[to], n + self.settled[to]
                if to >= 0:
                    self.fail[node], self.settled[node] = self.next[to][byte], n
            queue.extend((node, b, child) for b, child in self.next[node].items())

    def count(self, word: bytes) -> int:
        """The number of pieces, 0 if the vocabulary can't make up the word."""
        follow, fail, settled = self.next, self.fail, self.settled
        node = n = 0
        for byte in word:
            while byte not in follow[node]:
                n += settled[node]
                node = fail[node]
                if node < 0:
                    return 0
            node = follow[node][byte]
        while node != 1:
            n += settled[node]
            node = fail[node]
            if node < 0:
                return 0
        return n


class TextCounter:
    """Word, piece and unknown-word counts of texts; counts of pieces of text between spaces are remembered."""

    def __init__(self, ranks: str, room: int = 350_000):
        with open(ranks, "rb") as f:
            vocabulary = {base64.b64decode(line.split()[0]) for line in f if line.strip()}
        starts = {piece for piece in vocabulary if piece[:1] == b" "}
        self.counter = PieceCounter(starts, vocabulary - starts)
        self.known: dict[str, tuple[int, int, int]] = {}
        self.room = room

    def _count(self, part: str) -> tuple[int, int, int]:
        found = [self.counter.count(b" " + word.encode("utf-8", "replace")) for word in _WORDS.findall(part)]
        return len(found), sum(found) + found.count(0), found.count(0)

    def count(self, text: str) -> tuple[int, int, int]:
        parts = text.split()
        new = set(parts).difference(self.known)
        if len(self.known) > self.room:
            self.known.clear()
            new = set(parts)
        self.known.update((part, self._count(part)) for part in new)
        counts = [self.known[part] for part in parts]
        return tuple(map(sum, zip(*counts, strict=True))) if counts else (0, 0, 0)


def count_word_pieces(docs: DataFrame, ranks: str) -> DataFrame:
    """`doc_id, n_words, n_pieces, n_unknown` of each whole text.

    `ranks` is the path, readable on every worker, of a vocabulary with one
    base64 token in front of each line. Tokens with a leading space start a
    word, all others continue one. A word that the vocabulary can't make up
    counts as one piece and as unknown. Null and empty texts have no words;
    null keys and repeated rows pass through.
    """
    names = ["doc_id", "n_words", "n_pieces", "n_unknown"]

    def count(batches):
        counter = once_per_worker(TextCounter, ranks)
        for batch in batches:
            for part in slices(batch, 1024):
                rows = zip(*map(counter.count, texts_of(part.column(1))), strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(x, pa.int64()) for x in rows)], names)

    return keyed_texts(docs).mapInArrow(count, ", ".join(f"{name} bigint" for name in names))
