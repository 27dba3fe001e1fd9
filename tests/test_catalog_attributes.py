"""Supplied product attributes and limits on the length of catalog values."""

from __future__ import annotations

import pytest

from fixtures import rows
from tillroll.operators import catalog
from tillroll.plans import daily, warehouse_jobs
from tillroll.schemas import PRODUCTS

GIVEN = ("product_code", "category", "supplier_country", "is_active", "source")


def test_supplied_rows_win_over_defaults(spark):
    canonical = spark.createDataFrame([("A", "LAMP"), ("B", "MUG"), ("C", "BOWL")], "product_code string, canonical_description string")
    given = spark.createDataFrame([("A", "HOME", None), ("B", None, "Spain"), ("Z", "GONE", None)], "product_code string, category string, supplier_country string")
    found = daily.derived_catalog(canonical, given)
    assert rows(found, "product_code", "canonical_name", "category", "supplier_country", "is_active", "source") == [
        ("A", "LAMP", "HOME", None, True, "derived_from_transactions"), ("B", "MUG", None, "Spain", True, "derived_from_transactions"),
        ("C", "BOWL", "SIN_CATEGORIA", None, True, "derived_from_transactions")]


def test_a_run_with_the_current_attributes_changes_none(spark, odd):
    stored = spark.read.parquet(f"{odd}/catalog_products.parquet")
    after = warehouse_jobs.daily_run_with_attributes(spark, odd)
    same = after.join(stored.select("product_code"), "product_code", "left_semi")
    assert rows(same, *GIVEN) == rows(stored, *GIVEN) and after.count() > stored.count()
    with pytest.raises(daily.ConstraintViolation):
        warehouse_jobs.daily_run_with_attributes(spark, odd, on_violation="fail")


def test_only_longer_texts_are_listed(spark):
    table = spark.createDataFrame([("A" * 50, "É" * 255, "c" * 101, None, True, "s"), ("B" * 51, "n" * 256, None, "x\n" * 50, True, "s")], PRODUCTS)
    assert rows(catalog.overlong_values(table), "column_name", "length", "allowed") == [("canonical_name", 256, 255), ("category", 101, 100), ("product_code", 51, 50)]
