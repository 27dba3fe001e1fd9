"""Dropping lines that many documents share, with levelled sorted runs of line hashes.

Documents are taken in batches. What a batch adds is one run: the hashes of its
lines, sorted, each with the number of its documents that hold the line. Lines
that an earlier run already knows to be common are left out by an anti-join, so
a run stays as small as the news in its batch. Once a level has several runs
they are merged into one run of the next level, adding up the counts. So every
hash is rewritten a few times at most, however many batches follow.

All runs together tell which lines are common. Those are then removed from
every document, earlier batches included.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import keyed_texts, slices, texts_of
from tillroll.session import written

BATCHES, RUNS_A_LEVEL = 8, 4
# Lines with at least this share of all line occurrences are looked up by broadcast; there can't be more of them than its inverse.
HOT_SHARE = 1e-5

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Counts of documents for each line hash, in sorted runs on shared storage.

    `least` is the number of documents from which a line is common.
    """

    def __init__(self, least: int, runs_a_level: int = RUNS_A_LEVEL):
        self.least = least
        self.runs_a_level = runs_a_level
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("a", "b").agg(F.sum("n").alias("n"))

    def _add(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(written(run.sortWithinPartitions("a", "b"), "line-run"))
        if len(self.levels[level]) == self.runs_a_level:
            full, self.levels[level] = self.levels[level], []
            self._add(self._merged(full), level + 1)

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row `a, b` for each document and different line in it."""
        counts = lines.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
        known = [run.where(F.col("n") >= self.least).select("a", "b") for level in self.levels for run in level]
        if known:
            counts = counts.join(reduce(DataFrame.union, known), ["a", "b"], "left_anti")
        self._add(counts, 0)

    def common(self) -> DataFrame:
        """`a, b, n` of the common lines; `n` counts documents up to the batch in which the line became common, at least."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("n") >= self.least)


def line_hashes(text: Column, shortest: int) -> Column:
    """For each line two hashes of its key, or null where the key is shorter than `shortest` code points."""

    def key(line):
        bare = F.btrim(line, F.lit(SPACE))
        return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))

    def hashes(key):
        return F.when(F.length(key) >= shortest, F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))

    return F.transform(F.transform(F.split(text, "\n", -1), key), hashes)


def _without(batches):
    """The texts without the lines at the given places."""
    for batch in batches:
        for part in slices(batch):
            kept, sizes, dropped = [], [], []
            for text, places in zip(texts_of(part["text"]), part["places"].to_pylist(), strict=True):
                sizes.append(text.count("\n") + 1)
                dropped.append(len(places or ()))
                if places:
                    gone = set(places)
                    text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
                kept.append(text)
            columns = [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_lines", "n_dropped", "text"])


def drop_common_lines(docs: DataFrame, least: int = 10, shortest: int = 1, batches: int = BATCHES) -> DataFrame:
    """`doc_id, n_lines, n_dropped, text`: every document without the lines that at least `least` documents hold.

    Lines end at line feeds. Two lines are the same if they are equal without
    ASCII white space at their ends and with A to Z in lower case; lines of
    fewer than `shortest` code points then are never dropped. `n_lines` counts
    lines before dropping. A null or empty text is one empty line. Every row is
    a document of its own, repeated rows and rows without a key too.
    """
    docs = keyed_texts(docs).withColumn("text", F.coalesce("text", F.lit("")))
    # A row is known by hashes of its key and text: equal rows lose the same lines.
    row = F.struct(F.xxhash64("doc_id", "text").alias("x"), F.xxhash64("text", "doc_id").alias("y")).alias("row")
    hashed = written(docs.select(row, line_hashes(F.col("text"), shortest).alias("lines")), "line-hashes")

    runs = LineRuns(least)
    for batch in range(batches):
        lines = hashed.where(F.pmod("row.x", F.lit(batches)) == batch).select(F.explode(F.array_distinct("lines")).alias("line"))
        runs.add(lines.where("line is not null").select("line.*"))
    common = written(runs.common(), "common-lines")

    total = hashed.agg(F.sum(F.size("lines"))).first()[0] or 0
    hot = F.col("n") >= max(total * HOT_SHARE, 1)
    places = hashed.select("row", F.posexplode("lines").alias("place", "line")).where("line is not null").select("row", "place", "line.*")
    often = F.broadcast(common.where(hot).select("a", "b"))
    found = places.join(often, ["a", "b"], "left_semi").unionByName(
        places.join(often, ["a", "b"], "left_anti").join(common.where(~hot).select("a", "b"), ["a", "b"], "left_semi")
    )
    found = found.groupBy("row").agg(F.collect_set("place").alias("places"))
    return docs.withColumn("row", row).join(found, "row", "left").select("doc_id", "text", "places").mapInArrow(
        _without, "doc_id bigint, n_lines bigint, n_dropped bigint, text string"
    )
