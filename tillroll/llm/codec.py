"""Encoding documents to token ids and back, reusing the parts that documents share.

Copies, licence texts and quoted passages repeat across a corpus. Each text is
cut into chunks where a rolling hash of the last characters says so; the cuts
depend on the content alone, so a passage that two documents share gives the
same chunks in both, wherever it stands. A chunk is encoded once by each
Python worker and then looked up.

A cut may fall inside a word, where the ids of the two sides are not those of
the whole. The joint is therefore encoded anew from the last white space of
one chunk to the first white space of the next, or further while a chunk has
none. Tokens never span white space, so from there on old and new ids agree.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.pieces import PieceEncoder, keyed_texts, load_tokenizer, once_per_worker, slices, texts_of

# Characters that the rolling hash covers, and the mean number between two cuts (both powers of two).
WINDOW, MEAN_CHUNK = 16, 1024
_SPACE = re.compile(r"[ \n]")


def chunk_starts(text: str) -> list[int]:
    """Where content-defined chunks start, the first at 0."""
    with np.errstate(over="ignore"):
        h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint32)
        h = (h + np.uint32(1)) * np.uint32(2654435761)
        h ^= h >> np.uint32(15)
        span, factor = 1, 2246822519
        while span < WINDOW and len(h) > span:
            h = h[:-span] * np.uint32(factor) + h[span:]
            span, factor = span * 2, factor * factor % 2**32
    if span < WINDOW:
        return [0]
    cuts = np.flatnonzero((h >> np.uint32(7)) % np.uint32(MEAN_CHUNK) == 0) + WINDOW
    return [0, *cuts[cuts < len(text)].tolist()]


class ChunkEncoder:
    """Token ids of whole texts, each distinct chunk encoded once while remembered (`room` characters at most)."""

    def __init__(self, path: str, room: int = 32_000_000):
        self.pieces = PieceEncoder(path)
        if not self.pieces.drops_space:
            raise ValueError(f"{path}: chunks are joined at white space, which this tokenizer does not drop")
        self.room, self.held = room, 0
        self.known: dict[str, tuple[str, bytes | None, str]] = {}
        self.reused = self.encoded = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        split = []
        for text in texts:
            at = chunk_starts(text)
            split.append([text[a:b] for a, b in zip(at, [*at[1:], len(text)])])
        self._learn(split)
        joints, plan = [], []
        for chunks in split:
            parts, carry = [], ""
            for chunk in chunks:
                head, body, tail = self.known[chunk]
                if body is None:
                    carry += head
                    continue
                parts += [len(joints), body]
                joints.append(carry + head)
                carry = tail
            parts.append(len(joints))
            joints.append(carry)
            plan.append(parts)
        again = self.pieces.encode(joints)
        return [b"".join([again[x] if isinstance(x, int) else x for x in parts]) for parts in plan]

    def _learn(self, split: list[list[str]]) -> None:
        """Remember, of each new chunk, what stands before its first white space, the ids up to its last, and the rest."""
        if self.held > self.room:
            self.known.clear()
            self.held = 0
        new = list({chunk for chunks in split for chunk in chunks}.difference(self.known))
        self.encoded += len(new)
        self.reused += sum(map(len, split)) - len(new)
        self.held += sum(map(len, new))
        bodies, where = [], []
        for chunk in new:
            first = _SPACE.search(chunk)
            if not first:
                self.known[chunk] = (chunk, None, "")
                continue
            last = max(chunk.rfind(" "), chunk.rfind("\n"))
            where.append((chunk, chunk[: first.start()], chunk[last + 1 :]))
            bodies.append(chunk[first.start() : last + 1])
        for (chunk, head, tail), ids in zip(where, self.pieces.encode(bodies), strict=True):
            self.known[chunk] = (head, ids, tail)


class Decoder:
    """Texts of ids, equal to the tokenizer's own decoding with special tokens kept."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        # Without a decoder of its own a tokenizer joins its tokens by spaces.
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(size)] if self.tokenizer.decoder is None else None
        if self.tokens and None in self.tokens:
            self.tokens = None

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokens:
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`doc_id, ids`: the token ids of each whole text, as little-endian unsigned 32-bit integers.

    `tokenizer` is the path, readable on every worker, of a tokenizers file
    whose tokenizer drops white space. A null text reads as empty and gives no
    ids; repeated rows and null keys pass through; other columns are dropped.
    """

    def encode(batches):
        encoder = once_per_worker(ChunkEncoder, tokenizer)
        for batch in batches:
            for part in slices(batch):
                ids = encoder.encode(texts_of(part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return keyed_texts(docs).mapInArrow(encode, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """`doc_id, ids, text`: the text that the tokenizer gives for each row's ids (null ids: an empty text)."""

    def decode(batches):
        decoder = once_per_worker(Decoder, tokenizer)
        for batch in batches:
            for part in slices(batch):
                texts = [decoder.decode(x or b"") for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, text string")
