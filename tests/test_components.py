"""Connected groups and the families built on them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.functions.numbers import ratio
from tillroll.operators.components import connected_groups
from tillroll.operators.families import product_families


def test_a_long_chain_of_codes_is_one_family(spark):
    rows = [(f"P{i:03d}", f"name {j}") for i in range(300) for j in (i, i + 1)] + [("Q", "alone"), ("R", None), ("", "name 1")]
    random.Random(0).shuffle(rows)
    got = {r.product_code: (r.group_id, r.group_size) for r in product_families(spark.createDataFrame(rows, "product_code string, description string")).collect()}
    assert got == {f"P{i:03d}": ("P000", 300) for i in range(300)} | {"Q": ("Q", 1), "R": ("R", 1)}


def test_no_links_give_no_groups(spark):
    assert connected_groups(spark.createDataFrame([(None, 1)], "a long, b long")).count() == 0


def test_ratio_of_sums_beyond_the_stored_precision(spark):
    big = F.lit("5" + "0" * 23).cast("decimal(30,2)")
    assert str(spark.range(1).select(ratio(big, big * 2, 2, "decimal(24,2)")).first()[0]) == "0.50"
