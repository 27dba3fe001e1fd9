"""A hidden Markov language model over words, trained on a corpus by Baum-Welch.

Frequent words are symbols of their own; all rarer ones share a symbol, within
which their smoothed counts divide the probability. Hidden states settle on
kinds of text, such as languages. Each training round is one pass over the
encoded corpus: tasks sum expected counts, and grouped sums of fixed size give
the next model. A text's probability comes from the scaled forward recursion
over all of its words and the end.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import keyed_texts, slices
from tillroll.session import scratch_dir

# Frequent words, hidden states, and training rounds.
WORDS, STATES, ROUNDS = 60_000, 4, 4
# Tokens of a text that are done at once, texts to start the states from, and tokens of each.
STRETCH, EXAMPLES, EXAMPLE = 256, 200, 5000
# Parts of the sums of a round, and tasks that first add up those of others.
_PARTS, _ADDERS = 16, 32


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z lowered."""
    return (text or "").encode("utf-8", "replace").lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """`word, n` over all texts."""

    def count(batches):
        found = Counter()
        for batch in batches:
            for text in batch.column(1).to_pylist():
                found.update(words_of(text))
            if len(found) > 400_000:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
                found = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return keyed_texts(docs).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Chain:
    """Start, step and symbol probabilities of the hidden states."""

    def __init__(self, start: np.ndarray, step: np.ndarray, symbols: np.ndarray):
        self.start, self.step, self.symbols = start, step, symbols  # symbols: one row for each symbol

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each sequence of symbols, none of them empty."""
        order = np.argsort([-len(x) for x in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        flat, first = np.concatenate([texts[i] for i in order]), np.cumsum(sizes) - sizes
        logs, state = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        for t in range(int(sizes[0])):
            n = int(np.searchsorted(-sizes, -t, "left"))
            state = (state[:n] if t == 0 else state[:n] @ self.step) * self.symbols[flat[first[:n] + t]]
            total = state.sum(1)
            logs[:n] += np.log10(total)
            state /= total[:, None]
        out = np.empty(len(texts))
        out[order] = logs
        return out

    def expect(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, steps and symbols over whole sequences, none of them empty, by forward and backward recursion.

        Sequences are cut into stretches that are worked on side by side. What
        passes from one stretch to the next is worked out first, from each
        stretch's effect on any state, so the cuts make no difference.
        """
        k, nothing = len(self.start), len(self.symbols)
        emit = np.vstack([self.symbols, np.ones(k)])  # after a text's end anything goes
        counts = np.array([-(-len(x) // STRETCH) for x in texts])
        order = np.argsort([-len(x) for x in texts], kind="stable")
        texts, counts = [texts[i] for i in order], counts[order]
        first = np.cumsum(counts) - counts
        seen = np.full((int(counts.sum()), min(STRETCH, max(map(len, texts)))), nothing)
        for at, text in zip(first, texts):
            seen[at : at + -(-len(text) // STRETCH)].ravel()[: len(text)] = text
        enter, leave, before = np.tile(self.start, (len(seen), 1)), np.ones((len(seen), k)), np.zeros((len(seen), k))
        several = int((counts > 1).sum())
        if several:
            effect = np.tile(np.eye(k), (int(counts[:several].sum()), 1, 1))
            for t in range(seen.shape[1]):
                effect = (effect if t == 0 else effect @ self.step) * emit[seen[: len(effect), t], None]
                effect /= effect.sum((1, 2), keepdims=True)
            for i in range(1, int(counts[0])):
                at = first[: int((counts > i).sum())] + i
                last = np.einsum("nk,nkj->nj", enter[at - 1], effect[at - 1])
                before[at] = last / last.sum(1, keepdims=True)
                enter[at] = before[at] @ self.step
            for i in range(int(counts[0]) - 1, 0, -1):
                at = first[: int((counts > i).sum())] + i
                back = np.einsum("nkj,nj->nk", effect[at], leave[at]) @ self.step.T
                leave[at - 1] = back / back.sum(1, keepdims=True)
        starts, steps, symbols = np.zeros(k), np.zeros_like(self.step), np.zeros((nothing + 1, k))
        begins = np.isin(np.arange(len(seen)), first)
        for at in range(0, len(seen), 512):
            some = slice(at, at + 512)
            now = seen[some]
            now = now[:, (now < nothing).any(0)]  # short texts come last, so most of them need no filling
            share = self._stretches(now, emit, enter[some], leave[some], before[some], steps)
            starts += share[0][begins[some]].sum(0)
            for j in range(k):
                symbols[:, j] += np.bincount(now.T.ravel(), share[:, :, j].ravel(), nothing + 1)
        return starts, steps * self.step, symbols[:-1]

    def _stretches(self, seen, emit, enter, leave, before, steps) -> np.ndarray:
        """The chance of each state at each place of some stretches; adds to `steps`, which are still to be multiplied by the chain's own."""
        length = seen.shape[1]
        chance, real = emit[seen.T], (seen.T < len(self.symbols))[:, :, None]
        ahead, scale = np.empty_like(chance), np.empty((length, len(seen), 1))
        for t in range(length):
            now = (enter if t == 0 else ahead[t - 1] @ self.step) * chance[t]
            scale[t] = now.sum(1, keepdims=True)
            ahead[t] = now / scale[t]
        back = leave / (ahead[-1] * leave).sum(1, keepdims=True)
        for t in range(length - 1, -1, -1):
            onward = chance[t] * back / scale[t]
            chance[t] = ahead[t] * back
            steps += (ahead[t - 1] if t else before).T @ (onward * real[t])
            back = onward @ self.step.T
        return chance


def first_chain(symbols: np.ndarray, examples: list[np.ndarray], states: int) -> Chain:
    """States that start from texts as unlike each other as possible, each mixed with the whole corpus."""
    profiles = np.array([np.bincount(x, minlength=len(symbols)) for x in examples] or [np.ones(len(symbols))], np.float32)
    unit = np.sqrt(profiles / profiles.sum(1, keepdims=True))
    chosen = [int(profiles.sum(1).argmax())]
    while len(chosen) < states:
        chosen.append(int((unit @ unit[chosen].T).max(1).argmin()))
    near = (unit @ unit[chosen].T).argmax(1)
    share = symbols / symbols.sum()
    own = np.array([profiles[near == k].sum(0) + profiles[c] for k, c in enumerate(chosen)]).T
    step = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    return Chain(np.full(states, 1 / states), step, 0.5 * own / own.sum(0) + 0.5 * share[:, None])


def train(encoded: DataFrame, symbols: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> Chain:
    """A chain from rows of `ids` (16-bit symbols); `symbols` counts each symbol in all of them."""
    # The first round starts from parts of a few texts, drawn from all by a hash.
    drawn, spare = F.xxhash64("ids"), F.greatest(F.length("ids") / 2 - EXAMPLE, F.lit(0)).cast("int") + 1
    part = F.substring("ids", 2 * F.pmod(drawn, spare).cast("int") + 1, F.lit(2 * EXAMPLE))
    some = encoded.where(F.length("ids") > 40).select(drawn.alias("drawn"), part.alias("ids")).orderBy("drawn", "ids").limit(EXAMPLES).collect()
    chain = first_chain(symbols, [np.frombuffer(r.ids, "<u2") for r in some], states)
    share = symbols / symbols.sum()
    for _ in range(rounds):

        def expect(batches, chain=chain):
            starts, steps, found = np.zeros(states), np.zeros((states, states)), np.zeros_like(chain.symbols)
            for batch in batches:
                for part in slices(batch, 1024):
                    a, b, c = chain.expect([np.frombuffer(x, "<u2") for x in part.column(0).to_pylist()])
                    starts, steps, found = starts + a, steps + b, found + c
            parts = [x.tobytes() for x in np.array_split(np.vstack([starts[None], steps, found]), _PARTS)]
            adder = pa.array([TaskContext.get().partitionId() % _ADDERS] * _PARTS, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), adder, pa.array(parts, pa.binary())], ["part", "adder", "sums"])

        def add(group: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x.as_py()) for x in group["sums"])
            return pa.table({"part": group["part"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

        sums = encoded.select("ids").mapInArrow(expect, "part int, adder int, sums binary")
        for keys in (["part", "adder"], ["part"]):
            sums = sums.groupBy(*keys).applyInArrow(add, "part int, sums binary")
        found = sorted(sums.collect(), key=lambda r: r.part)  # as many numbers as the model has
        if not found:
            break
        values = np.concatenate([np.frombuffer(r.sums) for r in found]).reshape(-1, states)
        starts, steps, counts = values[0] + 1, values[1 : states + 1] + 1, values[states + 1 :] + 20 * share[:, None]
        chain = Chain(starts / starts.sum(), steps / steps.sum(1, keepdims=True), counts / counts.sum(0))
    return chain


def score_texts(docs: DataFrame, held_out: Column, words: int = WORDS, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probabilities of all whole texts under models learnt from those that aren't held out.

    Returns `doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score`. `base_score` is that of single words with one added to each count;
    `score` that of the hidden Markov model. The end of a text counts as a
    token. A null text reads as empty and has the end alone; null keys and
    repeated rows get rows of their own; a null `held_out` counts as false.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    folder = scratch_dir(spark, "word-counts")
    count_words(docs.where(~F.col("held_out"))).write.parquet(folder)
    counts = spark.read.schema("word binary, n bigint").parquet(folder)
    texts = docs.where(~F.col("held_out")).count()
    distinct, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, total = distinct + (texts > 0), total + texts
    top = counts.orderBy(F.desc("n"), "word").limit(words).collect()  # bounded by `words`
    known = {bytes(r.word): i for i, r in enumerate(top)}
    often = np.array([*(r.n for r in top), 0, texts], float)  # then the symbols for rarer words and for the end
    rare, end = len(top), len(top) + 1
    often[rare] = total - often.sum()
    names = ["row", "doc_id", "held_out", "ids", "rare"]
    schema = "row bigint, doc_id bigint, held_out boolean, ids binary, rare array<binary>"

    def encode(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                ids, others = [], []
                for text in part.column(1).to_pylist():
                    found = words_of(text)
                    at = [known.get(w, rare) for w in found]
                    ids.append(np.array([*at, end], "<u2").tobytes())
                    others.append([w for w, i in zip(found, at, strict=True) if i == rare])
                rows = pa.array(range(row, row + len(ids)), pa.int64())
                row += len(ids)
                yield pa.RecordBatch.from_arrays([rows, part.column(0), part.column(2), pa.array(ids, pa.binary()), pa.array(others, pa.list_(pa.binary()))], names)

    folder = scratch_dir(spark, "encoded-texts")
    docs.mapInArrow(encode, schema).write.parquet(folder)
    encoded = spark.read.schema(schema).parquet(folder)
    chain = train(encoded.where(~F.col("held_out")), often + 0.01, states, rounds)
    # Rarer words are looked up by a join; none of them is frequent enough to overload a task.
    rest = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
    rest = rest.agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs"), F.count("n").alias("rare_known"))
    logs = np.log10(often + 1)
    logs[rare] = 0
    within = np.log10(often[rare] + max(distinct - len(top), 0) + 1)

    def score(batches):
        for batch in batches:
            for part in slices(batch, 1024):
                ids = [np.frombuffer(x, "<u2") for x in part.column(2).to_pylist()]
                base, hidden = [float(logs[x].sum()) for x in ids], chain.score(ids)
                few = [int((x == rare).sum()) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], part.column(3), part.column(4), pa.array([len(x) for x in ids], pa.int64()), pa.array(few, pa.int64()), pa.array(base), pa.array(hidden)],
                    ["doc_id", "held_out", "rare_logs", "rare_known", "n_tokens", "n_rare", "base", "hidden"],
                )

    scored = encoded.select("row", "doc_id", "held_out", "ids").join(rest, "row", "left").select(
        "doc_id", "held_out", "ids", F.coalesce("rare_logs", F.lit(0.0)).alias("rare_logs"), F.coalesce("rare_known", F.lit(0)).cast("bigint").alias("rare_known")
    )
    scored = scored.mapInArrow(score, "doc_id bigint, held_out boolean, rare_logs double, rare_known bigint, n_tokens bigint, n_rare bigint, base double, hidden double")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + F.col("rare_known") - F.lit(int(not texts))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.col("rare_logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("hidden") + F.col("rare_logs") - F.col("n_rare") * float(within)).alias("score"),
    )
