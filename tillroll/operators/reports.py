"""Business reports over the warehouse tables.

Return-rate reports historically joined every sale row of a product with
every return row of that product, so each product contributed
`sale_rows x return_rows` pairs; that is quadratic in a popular product. The
same sums follow from per-product aggregates:

    joined gross    = G * max(return_rows, 1)
    joined returned = V * sale_rows

where G is the product's gross and V its returned value. `fanout=True`
reproduces the joined figures, `fanout=False` counts each sale and return
once. Both need a single grouping of the stacked sale and return rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import ratio

MONEY = "decimal(24,2)"


def monthly_net_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue per UTC month of the stored sales, ascending; months without sales absent."""
    mes = F.date_trunc("month", "invoice_date_utc").cast("timestamp_ntz")
    return (
        sales.groupBy(mes.alias("mes"))
        .agg(F.sum("net_revenue").cast(MONEY).alias("ventas_netas"))
        .orderBy("mes")
    )


def product_sales_returns(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Per sold product: sale and return row counts, gross and returned value.

    Sale and return rows are stacked and grouped once per product (one
    map-side-combined shuffle, no join); groups without a sale are dropped
    afterwards. Returns without a code belong to no product, so they are
    left out, and sales without a code form one product of their own.
    """
    s = sales.select("product_code", F.lit(1).alias("sale"), F.col("gross_revenue").alias("g"))
    r = returns.filter(F.col("product_code").isNotNull()).select(
        "product_code", F.lit(1).alias("ret"), F.col("return_value").alias("rv"))
    per = s.unionByName(r, allowMissingColumns=True).groupBy("product_code").agg(
        F.sum("sale").alias("sale_rows"), F.sum("ret").alias("return_rows"),
        F.sum("g").alias("gross"), F.sum("rv").alias("returned"),
    )
    return per.filter(F.col("sale_rows").isNotNull()).select(
        "product_code",
        F.col("sale_rows").cast("bigint"),
        F.coalesce("return_rows", F.lit(0)).cast("bigint").alias("return_rows"),
        F.col("gross").cast(MONEY).alias("gross"),
        F.coalesce("returned", F.lit(0)).cast(MONEY).alias("returned"),
    )


def _per_product(sales: DataFrame, returns: DataFrame, fanout: bool) -> DataFrame:
    base = product_sales_returns(sales, returns)
    if fanout:
        gross = F.col("gross") * F.greatest(F.col("return_rows"), F.lit(1))
        returned = F.col("returned") * F.col("sale_rows")
    else:
        gross, returned = F.col("gross"), F.col("returned")
    return base.select("product_code", gross.cast(MONEY).alias("revenue_bruto"),
                       returned.cast(MONEY).alias("valor_devuelto"))


def category_revenue_returns(sales: DataFrame, returns: DataFrame, catalog: DataFrame,
                             fanout: bool = True) -> DataFrame:
    """Gross, returned value and return percentage per catalog category (NULL is a group)."""
    per_product = _per_product(sales, returns, fanout)
    cats = per_product.join(catalog.select("product_code", "category"), "product_code", "left")
    agg = cats.groupBy("category").agg(
        F.sum("revenue_bruto").cast(MONEY).alias("revenue_bruto"),
        F.sum("valor_devuelto").cast(MONEY).alias("valor_devuelto"),
    )
    return agg.select(
        "category", "revenue_bruto", "valor_devuelto",
        ratio(F.col("valor_devuelto") * 100, F.col("revenue_bruto"), 2, "decimal(24,2)").alias("pct_devolucion"),
    ).orderBy(F.desc_nulls_first("revenue_bruto"), F.asc_nulls_last("category"))


def worst_return_categories(sales: DataFrame, returns: DataFrame, catalog: DataFrame,
                            fanout: bool = True) -> DataFrame:
    """Categories by return percentage, worst first (NULL percentages first), no limit."""
    rows = category_revenue_returns(sales, returns, catalog, fanout)
    return rows.orderBy(F.desc_nulls_first("pct_devolucion"), F.asc_nulls_last("category"))


def top_products_net_revenue(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest net revenue (NULL totals rank first)."""
    per = sales.groupBy("product_code").agg(F.sum("net_revenue").cast(MONEY).alias("revenue_neto"))
    return per.orderBy(F.desc_nulls_first("revenue_neto"), F.asc("product_code")).limit(k)


def top_products_return_rate(sales: DataFrame, returns: DataFrame, k: int = 10, fanout: bool = True) -> DataFrame:
    """The k sold products with the highest return rate, ranked on the rounded rate."""
    per = _per_product(sales, returns, fanout).filter(F.col("revenue_bruto") > 0)
    rate = ratio(F.col("valor_devuelto"), F.col("revenue_bruto"), 4, "decimal(24,4)")
    return (
        per.withColumn("tasa_devolucion", rate)
        .orderBy(F.desc_nulls_first("tasa_devolucion"), F.asc("product_code"))
        .limit(k)
    )


def _ticket(gross: str = "gross_revenue"):
    return ratio(F.sum(gross), F.count(gross), 2, "decimal(24,2)")


def country_ticket(sales: DataFrame) -> DataFrame:
    """Sale lines and mean line value per exact country text, most lines first."""
    return sales.groupBy("country").agg(
        F.count(F.lit(1)).alias("num_transacciones"), _ticket().alias("ticket_promedio")
    ).orderBy(F.desc("num_transacciones"), F.asc_nulls_last("country"))


def customer_segments(sales: DataFrame, unknown: str = "UNKNOWN") -> DataFrame:
    """Identified versus unidentified customers: lines, mean line value, total gross."""
    seg = F.when(F.col("customer_id").eqNullSafe(F.lit(unknown)), "sin_identificar").otherwise("identificado")
    return sales.groupBy(seg.alias("segmento")).agg(
        F.count(F.lit(1)).alias("num_transacciones"),
        _ticket().alias("ticket_promedio"),
        F.sum("gross_revenue").cast(MONEY).alias("revenue_total"),
    )


def distinct_product_count(sales: DataFrame) -> DataFrame:
    return sales.agg(F.count_distinct("product_code").cast("bigint").alias("total_codigos_unicos"))


def join_catalog(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each sale with its product category; codes missing from the catalog get NULL."""
    return sales.select("sale_id", "product_code").join(
        catalog.select("product_code", "category"), "product_code", "left"
    ).select("sale_id", "product_code", "category")
