"""Categories for products that have none, taken from the products with the most similar names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.catalog import CATALOG_DEFAULTS
from tillroll.session import written

UNCATEGORIZED = CATALOG_DEFAULTS["category"]
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def lacks_category(category: str = "category") -> Column:
    return F.coalesce(F.col(category), F.lit(UNCATEGORIZED)) == UNCATEGORIZED


def name_words(name: str) -> Column:
    """The different words of a name in upper case, sorted; NULL without a name."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.upper(name), F.lit(WORD), F.lit(0))))


def _most_similar(names: DataFrame, known: DataFrame, least: float, parts: int) -> DataFrame:
    """`words, similarity, category` for the `names` that have a known name at a similarity of `least` or more.

    Two such names share so many words that one of them is among the rarest of
    the name, so its most common words are not looked up. Each pair is compared
    once, at the rarest word it shares.
    """
    needed = F.greatest(F.ceil(F.size("words") * least).cast("int"), F.lit(1))
    looked_up = F.slice("rare", 1, F.greatest(F.size("rare") - needed + 1, F.lit(0)))
    # A word of very many names is compared in several tasks.
    wanted = names.select("words", "rare", F.explode(looked_up).alias("word"), F.pmod(F.hash("words"), F.lit(parts)).alias("part"))
    offered = known.select(F.col("words").alias("other"), "category", "n", F.explode("words").alias("word"))
    offered = offered.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    both = F.array_intersect("rare", "other")
    pairs = wanted.join(offered, ["word", "part"]).withColumn("both", both).where(F.get("both", F.lit(0)) == F.col("word"))
    shared = F.size("both")
    pairs = pairs.withColumn("similarity", shared / (F.size("words") + F.size("other") - shared)).where(F.col("similarity") >= least)
    votes = pairs.groupBy("words", "similarity", "category").agg(F.sum("n").alias("n"))
    first = F.min(F.struct((-F.col("similarity")).alias("s"), (-F.col("n")).alias("n"), "category"))
    return votes.groupBy("words").agg(first.alias("_first")).select("words", (-F.col("_first.s")).alias("similarity"), "_first.category")


def categorize_products(products: DataFrame, parts: int = 8) -> DataFrame:
    """`product_code, canonical_name, category, similarity` for each of `products` that lacks a category.

    The similarity of two names is the number of words in both, divided by that
    in either; case, order, punctuation and repeats don't matter. A product gets
    the most frequent category among all products at its highest similarity, the
    smallest of equally frequent ones. With no word in common, or no name, it
    stays uncategorized with a similarity of 0.
    """
    rows = products.select("product_code", "canonical_name", "category", name_words("canonical_name").alias("words"))
    known = written(rows.where(~lacks_category()).where(F.size("words") > 0).groupBy("words", "category").agg(F.count(F.lit(1)).alias("n")), "categorized")
    lacking = rows.where(lacks_category()).drop("category")

    uses = known.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    names = lacking.select("words").distinct().select("words", F.explode("words").alias("word")).join(uses, "word")
    rarest = F.array_sort(F.collect_list(F.struct("uses", "word")))
    names = written(names.groupBy("words").agg(rarest["word"].alias("rare")), "names")

    close = written(_most_similar(names, known, 0.5, parts), "similar")
    other = _most_similar(names.join(close, "words", "left_anti"), known, 0.0, parts)
    found = lacking.join(close.unionByName(other), "words", "left")
    return found.select("product_code", "canonical_name", F.coalesce("category", F.lit(UNCATEGORIZED)).alias("category"),
                        F.coalesce("similarity", F.lit(0.0)).alias("similarity"))
