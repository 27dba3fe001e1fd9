"""Product families: codes linked by a shared normalized description.

Two codes are linked when both have a line with the same normalized
description; a family is a connected group of linked codes, named after its
smallest code. Links are never listed pairwise (a description shared by n
codes would give n² pairs): each code is linked to the smallest code of each
of its descriptions, which joins the same groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_groups


def product_families(normalized: DataFrame) -> DataFrame:
    """`product_code, group_id, group_size` for every non-empty code.

    `group_id` is the smallest code (by code point) reachable through shared
    descriptions, however long the chain; it does not depend on input order.
    """
    code = F.col("product_code")
    named = normalized.filter(code.isNotNull() & (F.length(code) > 0)).select("product_code", "description").distinct()
    # A null description joins nothing; its code stays linked to itself.
    least = named.groupBy("description").agg(F.min("product_code").alias("least"))
    links = named.join(least, "description", "left").select("product_code", F.coalesce("least", "product_code").alias("least"))
    groups = connected_groups(links)
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group").select(
        F.col("node").alias("product_code"), F.col("group").alias("group_id"), F.col("group_size").cast("bigint")
    )
