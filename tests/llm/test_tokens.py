"""Encoding, shards, packing and piece counts against the tokenizer itself and plain versions."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from llm.samples import SCHEMA, documents, odd_documents, prose
from tokenizers import Tokenizer

from tillroll.llm import codec, packing, pieces, shards, word_pieces
from tillroll.llm.pieces import PieceEncoder
from tillroll.session import scratch_dir


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name, text):
    return Tokenizer.from_file(path(name)).encode(text or "", add_special_tokens=False).ids


def raw(ids):
    return np.array(ids, "<u4").tobytes()


def test_encode_and_decode_equal_the_tokenizer(spark):
    docs, name = odd_documents(spark), "word_bpe_49k.json"
    got = codec.decode_documents(codec.encode_documents(docs, path(name)), path(name)).collect()
    tokenizer = Tokenizer.from_file(path(name))
    want = []
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        want.append((row.doc_id, raw(ids), tokenizer.decode(ids, skip_special_tokens=False)))
    assert Counter((r.doc_id, bytes(r.ids), r.text) for r in got) == Counter(want)


def test_shared_chunks_are_encoded_once():
    encoder, passage = codec.ChunkEncoder(path("word_bpe_49k.json")), prose(5, 3000)
    encoder.encode([passage])
    before = encoder.encoded
    encoder.encode(["other words in front, " + passage])
    assert encoder.encoded - before <= 2 and encoder.reused >= before - 2


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_forgetting_pieces_changes_nothing(name):
    texts = [prose(i, 200) for i in range(20)]
    small = PieceEncoder(path(name), room=50)
    assert [x for text in texts for x in small.encode([text])] == [raw(plain_ids(name, text)) for text in texts]


def test_shards_give_back_every_document_in_order(spark):
    docs, folder = odd_documents(spark), scratch_dir(spark, "shards")
    shards.write_shards(docs, folder, path("byte_bpe_50k.json"), end_id=2, shard_ids=2000)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    got = shards.read_shards(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == [r.doc_id for r in rows]
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == Counter((r.doc_id, raw([*plain_ids("byte_bpe_50k.json", r.text), 2])) for r in rows)
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got)])[:-1].tolist()
    assert shards.fetch(spark, folder, 7) == [*plain_ids("byte_bpe_50k.json", "word " * 4000), 2]
    assert shards.fetch(spark, folder, 12345) is None


def test_shards_give_back_the_memory_of_their_workers(spark, monkeypatch):
    freed, freeing = [], pieces.freeing
    monkeypatch.setattr(shards, "freeing", lambda work: freed.append(work.__name__) or freeing(work), raising=False)
    folder = scratch_dir(spark, "shards")
    shards.write_shards(documents(spark, ["a", "b c", None]), folder, path("byte_bpe_50k.json"), end_id=2)
    assert shards.read_shards(spark, folder).count() == 3 and freed == ["write", "read"]


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 20_000)
    keys = np.unique(keys)
    found = shards.PerfectHash(shards.PerfectHash.build(keys)).find(keys)
    assert sorted(found.tolist()) == list(range(len(keys)))


def test_packing_cuts_only_long_documents_and_leaves_no_gap(spark):
    docs = odd_documents(spark)
    rows = packing.pack_documents(docs, path("byte_bpe_50k.json"), capacity=256).collect()
    expected = Counter()
    for row in docs.collect():
        ids = [*plain_ids("byte_bpe_50k.json", row.text), 0]
        first = (len(ids) - 1) % 256 + 1
        cuts = [0, *range(first, len(ids) + 1, 256)]
        expected.update((row.doc_id, i, a, b - a, zlib.crc32(raw(ids[a:b]))) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter(tuple(r)[:5] for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    by_volume, alone = -(-sum(r.length for r in rows) // 256), sum(r.length > 128 for r in rows)
    assert len(sequences) <= 11 / 9 * max(by_volume, alone) + 1  # what best fit guarantees for any lengths


def test_plan_packs_every_length_tightly():
    r = np.random.default_rng(3)
    histogram = Counter(r.integers(1, 129, 30_000).tolist())
    plan = packing.plan_sequences(histogram, 128)
    used = Counter()
    for times, items in plan:
        assert times > 0 and sum(items) <= 128
        for x in items:
            used[x] += times
    assert used == histogram
    assert sum(times for times, _ in plan) <= 1.01 * sum(k * n for k, n in histogram.items()) / 128 + 1
    assert packing.plan_sequences({}, 128) == []


def test_empty_table(spark):
    docs, folder = spark.createDataFrame([], SCHEMA), scratch_dir(spark, "shards")
    assert codec.encode_documents(docs, path("word_bpe_49k.json")).count() == 0
    assert packing.pack_documents(docs, path("byte_bpe_50k.json")).count() == 0
    shards.write_shards(docs, folder, path("byte_bpe_50k.json"), end_id=2)
    assert shards.read_shards(spark, folder).count() == 0
    assert word_pieces.count_word_pieces(docs, path("byte_bpe_50k.tiktoken")).count() == 0


def longest_match(word, starts, others):
    """Plain greedy matching."""
    n, at = 0, 0
    while at < len(word):
        fit = [k for k in range(at + 1, len(word) + 1) if word[at:k] in (others if at else starts)]
        if not fit:
            return 0
        at, n = max(fit), n + 1
    return n


def test_piece_counts_equal_plain_greedy_matching():
    r = np.random.default_rng(7)
    some = lambda n: {bytes(r.integers(97, 100, r.integers(1, 6)).tolist()) for _ in range(n)}
    for _ in range(40):
        starts, others = some(8), some(8)
        counter = word_pieces.PieceCounter(starts, others)
        for word in [bytes(r.integers(97, 100, r.integers(1, 12)).tolist()) for _ in range(100)]:
            assert counter.count(word) == longest_match(word, starts, others), (word, starts, others)


def test_word_piece_counts_of_texts(spark):
    docs = documents(spark, [None, "", "the cat, the hat", "the cat, the hat"])
    rows = {r.doc_id: tuple(r)[1:] for r in word_pieces.count_word_pieces(docs, path("byte_bpe_50k.tiktoken")).collect()}
    assert rows[0] == rows[1] == (0, 0, 0)
    assert rows[2] == rows[3] and rows[2][0] == 5 and rows[2][2] == 0 and rows[2][1] >= 5
