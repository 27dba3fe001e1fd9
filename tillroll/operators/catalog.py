"""The product dimension derived from invoice lines.

Each product code gets a canonical name: its most frequent normalized
description over all clean lines (repeats, returns and later rejects vote
too). The derived rows are shaped with defaults and upserted as a type-1
dimension: a batch row overwrites every attribute of its code, nothing is
ever deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip_ws
from tillroll.schemas import PRODUCT_ATTRIBUTES, PRODUCT_WIDTHS, PRODUCTS

# Attribute defaults for a derived catalog row, used for columns the batch lacks.
CATALOG_DEFAULTS = {
    "category": "SIN_CATEGORIA",
    "supplier_country": None,
    "is_active": True,
    "source": "derived_from_transactions",
}


def normalize_descriptions(clean: DataFrame) -> DataFrame:
    """Lines with both a code and a description, the description stripped and upper-cased.

    Blank codes and blank descriptions are kept; only NULLs are dropped.
    """
    return clean.filter(F.col("product_code").isNotNull() & F.col("description").isNotNull()).select(
        "source_dataset", "product_code", F.upper(strip_ws("description")).alias("description"),
        *[c for c in ("src_row",) if c in clean.columns],
    )


def canonical_descriptions(normalized: DataFrame) -> DataFrame:
    """Most frequent normalized description per code; ties go to the smallest text.

    Counts per (code, description) are combined map-side, then the winner per
    code is the minimum of (-count, description), so no code's descriptions
    are ever gathered in one place.
    """
    counts = normalized.groupBy("product_code", "description").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("product_code").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("description").alias("d"))).alias("best")
    )
    return best.select("product_code", F.col("best.d").alias("canonical_description"))


def catalog_defaults(canonical: DataFrame) -> DataFrame:
    """Derived rows shaped as the product dimension.

    `canonical_name` comes from `canonical_description`. An attribute column
    the batch already has keeps its values, NULLs included; a missing one gets
    its default.
    """
    cols = [F.col("product_code"), F.col("canonical_description").alias("canonical_name")]
    for name, default in CATALOG_DEFAULTS.items():
        dtype = PRODUCTS[name].dataType
        cols.append((F.col(name) if name in canonical.columns else F.lit(default)).cast(dtype).alias(name))
    extra = [c for c in ("src_row",) if c in canonical.columns]
    return canonical.select(*cols, *extra)


def dedup_catalog(batch: DataFrame, order_column: str | None = "batch_order") -> DataFrame:
    """One row per product code: the first in batch order.

    Batch order is an explicit column (`order_column`); a batch without one
    must already hold one row per code.
    """
    attrs = list(PRODUCT_ATTRIBUTES)
    if order_column is None or order_column not in batch.columns:
        return batch.select("product_code", *attrs)
    best = batch.groupBy("product_code").agg(
        F.min(F.struct(F.col(order_column).alias("_o"), *[F.col(a) for a in attrs])).alias("_b")
    )
    return best.select("product_code", *[F.col(f"_b.{a}").alias(a) for a in attrs])


def upsert_catalog(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Type-1 upsert: batch codes take all five attributes, other target rows stay.

    Only the target's codes missing from the batch survive an anti join; the
    batch is then appended. Applying the same batch twice equals applying it
    once, and an empty batch leaves the target unchanged.
    """
    cols = ["product_code", *PRODUCT_ATTRIBUTES]
    kept = target.select(*cols).join(batch.select("product_code"), "product_code", "left_anti")
    return kept.unionByName(batch.select(*cols))


def supply_attributes(canonical: DataFrame, attributes: DataFrame) -> DataFrame:
    """Derived rows with the attributes supplied for their code, NULLs included, or the defaults where none are.

    `attributes` has one row per `product_code` and any of the attribute columns.
    """
    names = [name for name in CATALOG_DEFAULTS if name in attributes.columns]
    supplied = attributes.select("product_code", F.struct(*names).alias("_supplied"))
    value = lambda name: F.when(F.col("_supplied").isNull(), F.lit(CATALOG_DEFAULTS[name])).otherwise(F.col(f"_supplied.{name}"))
    return canonical.join(supplied, "product_code", "left").select(*canonical.columns, *(value(name).alias(name) for name in names))


def overlong_values(catalog: DataFrame, widths: dict[str, int] = PRODUCT_WIDTHS) -> DataFrame:
    """`product_code, column_name, length, allowed` of each text with more characters than its column is meant to take."""
    checks = [F.struct(F.lit(name).alias("column_name"), F.length(name).alias("length"), F.lit(width).alias("allowed")) for name, width in widths.items()]
    return catalog.select("product_code", F.explode(F.array(*checks)).alias("c")).select("product_code", "c.*").where("length > allowed")


def catalog_history(catalog: DataFrame) -> DataFrame:
    """The history of a catalog that kept none: each row is the open first version of its code, since an unknown date."""
    return catalog.select("product_code", F.lit(1).alias("version"), *PRODUCT_ATTRIBUTES,
                          F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))


def continue_history(history: DataFrame, batch: DataFrame, run_date: dt.date) -> DataFrame:
    """The history after an upsert of `batch` (one row per code) on `run_date`.

    A code whose attributes changed gets a new version: the open one ends on the
    run date, on which the new one starts. A version that started on this very
    date is overwritten instead, so a corrected rerun leaves no version without
    a day. Open versions always equal the upserted catalog, and repeating a run
    changes nothing.
    """
    columns, day = history.columns, F.lit(run_date).cast("date")
    attributes = F.struct(*PRODUCT_ATTRIBUTES)
    new = batch.select("product_code", attributes.alias("_new"))
    joined = history.where("valid_to is null").withColumn("_old", attributes).join(new, "product_code", "full")
    stays = F.col("_new").isNull() | F.col("_new").eqNullSafe(F.col("_old"))
    same_day = F.col("valid_from").eqNullSafe(day)

    def version(values, number, start, end):
        fields = [F.lit(number).cast("int").alias("version") if isinstance(number, int) else number.alias("version"), values.alias("values"),
                  start.alias("valid_from"), end.cast("date").alias("valid_to")]
        return F.struct(*fields)

    none, number, start = F.lit(None), F.col("version"), F.col("valid_from")
    versions = (
        F.when(number.isNull(), F.array(version(F.col("_new"), 1, day, none)))
        .when(stays, F.array(version(F.col("_old"), number, start, none)))
        .when(same_day, F.array(version(F.col("_new"), number, start, none)))
        .otherwise(F.array(version(F.col("_old"), number, start, day), version(F.col("_new"), number + 1, day, none)))
    )
    current = joined.select("product_code", F.explode(versions).alias("v"))
    current = current.select("product_code", "v.version", "v.values.*", "v.valid_from", "v.valid_to")
    return history.where("valid_to is not null").unionByName(current.select(columns))


def description_variants(clean: DataFrame) -> DataFrame:
    """Codes seen with more than one raw description before canonicalization."""
    rows = clean.filter(F.col("product_code").isNotNull() & F.col("description").isNotNull())
    per_code = rows.groupBy("product_code").agg(
        F.count_distinct("description").alias("raw_variants"),
        F.count_distinct(F.upper(strip_ws("description"))).alias("normalized_variants"),
    )
    return per_code.filter(F.col("raw_variants") > 1)


def uncatalogued_products(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Codes sold in the feeds that the catalog lacks, with line counts and a name.

    The lines are read once: counts per code and description give the number of
    lines, the first sighting and the canonical name alike.
    """
    described = clean.where("product_code <> ''").groupBy("product_code", F.upper(strip_ws("description")).alias("description"))
    counts = described.agg(F.count(F.lit(1)).alias("n"), F.min("invoice_date_utc").alias("first_seen"))
    name = F.when(F.col("description").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("description").alias("d")))
    missing = counts.join(catalog.select("product_code"), "product_code", "left_anti").groupBy("product_code").agg(
        F.sum("n").alias("lines"), F.min("first_seen").alias("first_seen"), F.min(name).alias("best"))
    return missing.select("product_code", "lines", "first_seen", F.col("best.d").alias("canonical_description"))
