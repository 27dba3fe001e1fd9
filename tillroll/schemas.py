"""Warehouse table schemas, keys and column limits.

The warehouse has two fact tables (sales and returns, kept apart so that net
revenue is a plain subtraction), a type-1 product dimension and a log of
rejected lines. Types follow the relational tables the loads were designed
for: `decimal(12,2)` prices, `decimal(14,2)` amounts, zone-less UTC times.
"""

from __future__ import annotations

from pyspark.sql import types as T

STORAGE_KEY = ("invoice_no", "product_code", "invoice_date_utc", "source_dataset")
BUSINESS_KEY = ("invoice_no", "product_code", "invoice_date_utc")

SALES = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("gross_revenue", T.DecimalType(14, 2)),
        T.StructField("net_revenue", T.DecimalType(14, 2)),
        T.StructField("invoice_date_utc", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("source_dataset", T.StringType()),
        T.StructField("process_date", T.DateType()),
    ]
)

RETURNS = T.StructType(
    [
        T.StructField("return_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("quantity_returned", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("return_value", T.DecimalType(14, 2)),
        T.StructField("invoice_date_utc", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("source_dataset", T.StringType()),
        T.StructField("process_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("canonical_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("supplier_country", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("source", T.StringType()),
    ]
)

REJECTED = T.StructType(
    [
        T.StructField("rejected_id", T.LongType()),
        T.StructField("source_dataset", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_payload", T.StringType()),
        T.StructField("rejected_at", T.TimestampNTZType()),
        T.StructField("process_date", T.DateType()),
    ]
)

# Longest texts, in characters, that the product dimension is meant to take.
PRODUCT_WIDTHS = {"product_code": 50, "canonical_name": 255, "category": 100, "supplier_country": 100, "source": 50}

PRODUCT_ATTRIBUTES = ("canonical_name", "category", "supplier_country", "is_active", "source")


class FactTable:
    """What the loader needs to know about one fact table."""

    def __init__(self, name: str, schema: T.StructType, id_column: str, not_null: tuple[str, ...],
                 positive: tuple[str, ...], widths: dict[str, int]):
        self.name = name
        self.schema = schema
        self.id_column = id_column
        self.not_null = not_null
        self.positive = positive
        self.widths = widths

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_WIDTHS = {
    "invoice_no": 50,
    "product_code": 50,
    "customer_id": 50,
    "source_dataset": 50,
    "country": 100,
}

SALES_TABLE = FactTable(
    "sales",
    SALES,
    "sale_id",
    not_null=("sale_id", "invoice_no", "product_code", "quantity", "unit_price", "gross_revenue",
              "invoice_date_utc", "process_date"),
    positive=("quantity", "unit_price"),
    widths=_WIDTHS,
)

RETURNS_TABLE = FactTable(
    "returns",
    RETURNS,
    "return_id",
    not_null=("return_id", "invoice_no", "product_code", "quantity_returned", "invoice_date_utc",
              "process_date"),
    positive=("quantity_returned",),
    widths=_WIDTHS,
)
