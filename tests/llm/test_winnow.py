"""Fingerprints against plain winnowing."""

from __future__ import annotations

from llm.samples import SCHEMA, odd_documents, prose

from tillroll.llm import winnow as w


def test_smallest_hash_of_each_window_is_chosen_rightmost_first():
    text = prose(3, 200) + "ab" * 200
    hashes, positions = w.winnow(text)
    # The hash of every gram, each taken from a text that holds nothing else.
    every = [int(w.winnow(text[i : i + w.GRAM])[0][0]) for i in range(len(text) - w.GRAM + 1)]
    want = []
    for i in range(len(every) - w.WINDOW + 1):
        window = every[i : i + w.WINDOW]
        at = max(j for j, h in enumerate(window) if h == min(window)) + i
        if not want or want[-1] != (every[at], at):
            want.append((every[at], at))
    assert list(zip(hashes.tolist(), positions.tolist())) == want


def test_a_shared_passage_always_shares_a_hash():
    for i in range(30):
        passage = prose(i, 60)[: w.GRAM + w.WINDOW - 1]
        a, b = prose(100 + i, 40) + passage + prose(200 + i, 9), prose(300 + i, 13) + passage
        assert w.likeness(w.winnow(a)[0], w.winnow(b)[0]) > 0


def test_short_texts_stay_like_their_half_edited_versions():
    for size in range(30, 200):
        text, after = prose(size, 60)[:size], prose(1000 + size, 60)
        half = size // 2
        edited = text[: size - half] + after[:half]
        assert w.likeness(w.winnow(text)[0], w.winnow(edited)[0]) > 0


def test_blocks_change_nothing(monkeypatch):
    text = prose(8, 900)
    whole = w.written(*w.winnow(text))
    monkeypatch.setattr(w, "_BLOCK", 500)
    assert w.written(*w.winnow(text)) == whole


def test_documents_meet_their_edits_and_successors(spark):
    docs = odd_documents(spark)
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    got = {(r.doc_id, r.n_chars): r for r in w.compare_with_edits(docs).collect()}
    assert w.compare_with_edits(docs).count() == len(rows)
    first = next(text for key, text in rows if key is not None)
    for (key, text), (_, after) in zip(rows, [*rows[1:], (0, first)]):
        if key in (None, 4):
            continue  # repeated keys may come in any order
        r, half = got[key, len(text)], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert r.edited == edited
        assert r.fingerprint == w.written(*w.winnow(text)) and r.edited_fingerprint == w.written(*w.winnow(edited))
        assert r.near_next == w.likeness(w.winnow(text)[0], w.winnow(after)[0])
    assert {r.doc_id: r.fingerprint for r in w.fingerprints(docs).collect()}[1] == ""


def test_empty_table(spark):
    assert w.compare_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_texts_differ_by_each_character():
    texts = ["a", "b", "ab", "ba", "abcdefg", "abcdefh", "bbcdefg", "abcdefg\0", "\0", "\0\0"]
    prints = [w.written(*w.winnow(text)) for text in texts]
    assert len(set(prints)) == len(texts) and all(p.endswith("@0") and "," not in p for p in prints)
