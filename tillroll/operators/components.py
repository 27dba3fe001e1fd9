"""Connected groups of linked rows.

Every round points rows at the smallest row among their neighbours, first for
the larger neighbours of each row, then for the smaller ones. Paths shorten by
a constant factor each time, so the rounds grow with the logarithm of the
longest chain, and there is no limit on them. All work is grouped minimums and
joins; a row with many neighbours never meets them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import written


def connected_groups(links: DataFrame) -> DataFrame:
    """`node, group` for each value in the two columns of `links`: the smallest value that links lead to.

    Links count in both directions. Repeated links, links of a value to itself
    and links with a null make no difference, but a value must stand in one
    link without nulls to be returned.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = links.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("group")).distinct()
    # A written table has a known size, so Spark can broadcast the sides of the joins while they are small.
    edges = written(edges, "edges")

    def state(edges):
        # A sum of hashes is the same for the same edges in any order.
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "group").cast("decimal(38,0)"))).first()

    before, now = None, state(edges)
    while now != before:
        # To the larger neighbours: your smallest neighbour, or me, is also in your group.
        both = edges.union(edges.select("group", "node")).toDF("at", "next")
        least = both.groupBy("at").agg(F.least(F.min("next"), F.col("at")).alias("group"))
        large = both.where("next > at").join(least, "at").select(F.col("next").alias("node"), "group")
        selves = edges.where("node = group")
        large = large.union(selves).distinct()
        # To the smaller ones and to myself: my smallest neighbour is in your group.
        least = large.groupBy("node").agg(F.min("group").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("group", "node")).alias("node"), F.col("least").alias("group"))
        edges = written(small.distinct(), "edges")
        before, now = now, state(edges)
    return edges.groupBy("node").agg(F.min("group").alias("group"))
