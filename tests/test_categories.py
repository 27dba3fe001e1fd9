"""Categories by similar names, against a comparison of every two names."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import regex

from tillroll.operators.categories import categorize_products
from tillroll.plans import upkeep, warehouse_jobs
from tillroll.plans.feed_jobs import canonical_descriptions

NONE = "SIN_CATEGORIA"


def words(name):
    return frozenset(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", (name or "").upper()))


def compared(products):
    """`{code: (name, category, similarity)}` from (code, name, category) rows."""
    known = [(words(name), category) for _, name, category in products if category not in (None, NONE)]
    out = {}
    for code, name, category in products:
        if category in (None, NONE):
            own = words(name)
            alike = [(Fraction(len(own & other), len(own | other) or 1), c) for other, c in known]
            best = max((s for s, _ in alike), default=0)
            votes = Counter(c for s, c in alike if s == best)
            out[code] = (name, min(votes, key=lambda c: (-votes[c], c)), float(best)) if best else (name, NONE, 0.0)
    return out


def found(rows):
    return {r.product_code: (r.canonical_name, r.category, r.similarity) for r in rows.collect()}


def test_odd_names_and_ties(spark):
    products = [
        ("1", "Red MUG, large", "KITCHEN"), ("2", "mug red", "GIFTS"), ("3", "mug  RED red", "GARDEN"), ("4", "CAFÉ SIGN", "DECOR"), ("5", None, "DECOR"),
        ("6", "...", "DECOR"), ("7", "RED-MUG", None), ("8", "café", NONE), ("9", None, None), ("10", "!!", None), ("11", "unheard of", None),
        ("12", "straße mug", None), ("13", "STRASSE", "TOYS"), ("14", "a b c d e f g red", None), ("15", "", NONE),
    ]
    table = spark.createDataFrame(products, "product_code string, canonical_name string, category string")
    want = compared(products)
    assert want["7"] == ("RED-MUG", "GARDEN", 1.0) and want["9"] == (None, NONE, 0.0) and want["12"][1] == "TOYS"
    assert found(categorize_products(table)) == want
    assert found(categorize_products(table.where("category is null"))) == {c: (n, NONE, 0.0) for c, n, category in products if category is None}
    assert categorize_products(table.limit(0)).count() == 0


def test_catalog_gets_the_categories_found(spark, sf001, odd):
    for folder in (sf001, odd):
        store = warehouse_jobs._seeded(spark, folder)
        before = {r.product_code: r for r in store.read("products").collect()}
        canonical = canonical_descriptions(spark, folder)
        names = {r.product_code: r.canonical_description for r in canonical.collect() if r.product_code}
        products = [(c, r.canonical_name if r.canonical_name is not None else names.get(c), r.category) for c, r in before.items()]
        products += [(c, name, None) for c, name in names.items() if c not in before]
        want = compared(products)
        assert any(0 < similarity < 0.5 for _, _, similarity in want.values())
        assert found(upkeep.categorize_products(store, canonical)) == want

        after = {r.product_code: r for r in store.read("products").collect()}
        assert set(after) == set(before) | set(names)
        for code, row in after.items():
            if code not in want:
                assert row == before[code]
            elif want[code][2] > 0:
                assert row.category == want[code][1]
            if code in before:
                assert row.canonical_name == before[code].canonical_name
