"""Encoding text piece by piece, remembering the pieces.

A byte-pair tokenizer never merges across its split points, and white space
always starts a new split. So a text's ids are the ids of its white-space
separated pieces, one after another, and a piece seen before costs a lookup
instead of an encoding. Words repeat far more than texts do.
"""

from __future__ import annotations

import ctypes
import gc
import os
import re
from array import array

import pyarrow as pa
from pyspark.sql import functions as F

# Where a text can always be cut: before a single space between two other characters.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
# Punctuation that never joins a letter or digit before it in one token.
_TAIL = ".,;:!?#$%&*)"
# Characters encoded at a time; longer texts are cut into blocks of about this size.
_BLOCK = 1 << 20

_loaded: dict[tuple, object] = {}


def once_per_worker(make, *args):
    """The object `make(*args)`, made on first use and then kept by this Python process."""
    key = (make.__qualname__, *args)
    if key not in _loaded:
        _loaded[key] = make(*args)
    return _loaded[key]


def load_tokenizer(path: str):
    """A tokenizer of the tokenizers library, running on the task's own core only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def blocks(text: str, size: int = _BLOCK):
    """The text cut into parts of about `size` characters at places where no token can span the cut."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class PieceEncoder:
    """Token ids of whole texts, equal to the tokenizer's own without special tokens added.

    Ids come as bytes: little-endian unsigned 32-bit integers. Tokenizers that
    drop white space and those that put a space at the front of the next word
    are both supported. At most `room` pieces are remembered; beyond that the
    memory is emptied and filled anew, which costs time, never correctness.
    """

    def __init__(self, path: str, room: int = 350_000):
        self.tokenizer = load_tokenizer(path)
        self.room = room
        self.known: dict[str, bytes | None] = {}
        self.others: dict[str, bytes] = {}
        apart = self._plain(["a"])[0] + self._plain(["b"])[0]
        self.drops_space = self._plain(["a B"])[0] == apart
        if not self.drops_space and self._plain(["a b"])[0] != self._plain(["a"])[0] + self._plain([" b"])[0]:
            raise ValueError(f"{path}: its tokens span white space, so texts cannot be encoded piece by piece")
        # The model alone is much faster than the whole tokenizer; plain words can go straight to it.
        self.mark = "" if self.drops_space else "\u0120"
        before = "" if self.drops_space else " "
        self.direct = all(self._words([w])[0] == self._plain([before + w])[0] for w in ("a", "the", "encoding", "qzxv"))

    def _words(self, words) -> list[bytes]:
        """Ids of ASCII words that follow white space, in the letters the model sees."""
        tokenize, mark = self.tokenizer.model.tokenize, self.mark
        return [array("I", [t.id for t in tokenize(mark + w)]).tobytes() for w in words]

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        gc.disable()  # nothing here refers to itself, and walking through all remembered pieces is slow
        try:
            return self._encode(texts)
        finally:
            gc.enable()

    def _encode(self, texts: list[str]) -> list[bytes]:
        parts = [(i, part) for i, text in enumerate(texts) for part in blocks(text)]
        out: list[list[bytes]] = [[] for _ in texts]
        start = size = 0
        for end, (_, part) in enumerate(parts, 1):
            size += len(part)
            if size >= _BLOCK or end == len(parts):
                group = parts[start:end]
                for (i, _), ids in zip(group, self._group([p for _, p in group]), strict=True):
                    out[i].append(ids)
                start, size = end, 0
        return [x[0] if len(x) == 1 else b"".join(x) for x in out]

    def _group(self, parts: list[str]) -> list[bytes]:
        if self.drops_space:
            split = [p.replace("\n", " ").split(" ") for p in parts]
            self._learn(split, "")
            return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        split = [p.replace("\n", " \n").split(" ") for p in parts]  # a line end before a word stands alone, too
        firsts = self._others([pieces[0] for pieces in split])
        rests = [pieces[1:] for pieces in split]
        self._learn(rests, " ")
        out = []
        for part, first, rest in zip(parts, firsts, rests, strict=True):
            try:
                out.append(first + b"".join(map(self.known.__getitem__, rest)))
            except TypeError:  # white space next to a space: these belong together, so cut elsewhere
                cuts = [0, *(m.start() for m in _SAFE_CUT.finditer(part)), len(part)]
                out.append(b"".join(self._others([part[a:b] for a, b in zip(cuts, cuts[1:])])))
        return out

    def _learn(self, split: list[list[str]], before: str) -> None:
        """Remember the ids of every piece: those of its word, then those of the punctuation behind it."""
        known = self.known
        new = set().union(*split).difference(known)
        if len(known) + len(new) > self.room:
            known.clear()
            new = set().union(*split)
        words, tailed, lines = set(), [], []
        for piece in new:
            word = piece.rstrip(_TAIL)
            if before and (not piece or piece[-1].isspace() or piece[0].isspace() and piece[0] != "\n"):
                known[piece] = None
            elif before and piece[0] == "\n":
                lines.append(piece)
            elif len(word) < len(piece) and word and word[-1].isalnum() and not word[0].isspace():
                tailed.append((piece, word))
                if word not in known:
                    words.add(word)
            else:
                words.add(piece)
        plain = [w for w in words if w.isascii() and w.isalpha()] if self.direct else []
        known.update(zip(plain, self._words(plain if before else map(str.lower, plain)), strict=True))
        rest = list(words.difference(plain))
        known.update(zip(rest, self._plain([before + w for w in rest]), strict=True))
        known.update(zip(lines, self._others(lines), strict=True))
        tails = self._others([piece[len(word) :] for piece, word in tailed])
        for (piece, word), ids in zip(tailed, tails, strict=True):
            known[piece] = known[word] + ids

    def _others(self, pieces: list[str]) -> list[bytes]:
        new = list(set(pieces).difference(self.others))
        if len(self.others) + len(new) > self.room // 4:
            self.others.clear()
            new = list(set(pieces))
        self.others.update(zip(new, self._plain(new), strict=True))
        return [self.others[p] for p in pieces]


def texts_of(column: pa.ChunkedArray | pa.Array) -> list[str]:
    """A text column as strings; null reads as empty."""
    return ["" if x is None else x for x in column.to_pylist()]


def slices(batch: pa.RecordBatch, rows: int = 256, size: int = 1 << 22):
    """The batch in parts of a few rows and about `size` bytes, so that what is made from it stays small; a longer row stands alone."""
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        if part.num_rows > 1 and part.nbytes > size:
            yield from slices(part, -(-part.num_rows // 2), size)
        else:
            yield part


def freeing(work):
    """The same function of record batches, which gives unused memory back to the system when its task ends.

    Spark keeps Python workers for later tasks and other jobs, and with them all memory that they hold.
    """

    def run(batches):
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
            if trim:
                trim(0)

    return run


def keyed_texts(docs, key: str = "doc_id", text: str = "text"):
    """The key and text columns alone, so that other columns and their names never matter."""
    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
