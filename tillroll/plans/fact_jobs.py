"""Reports and analytics over the stored warehouse tables, each a function of
(spark, folder).

`folder` holds `fact_sales`, `fact_returns` and `catalog_products` as Parquet
tables. Next to each job whose result SQL can state exactly is the same
result written as SQL for an independent engine (DuckDB), over views named
after those tables. The SQL keeps the reports' original formulation (for
example the literal many-to-many join of sales with returns), so comparing it
with the Spark job checks the rewrites, not just the arithmetic.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import analytics, customers, reports
from tillroll.operators import warehouse as wh
from tillroll.schemas import RETURNS_TABLE, SALES_TABLE
from tillroll.session import scratch_dir
from tillroll.sources.tables import publish_table, read_table


def table(folder: str, name: str) -> str:
    """Path of the Parquet table `name` in `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table(folder, "fact_sales"))


def _returns(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table(folder, "fact_returns"))


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table(folder, "catalog_products"))


def _half_away(num: str, den: str, scale: int) -> str:
    """SQL for num/den rounded half away from zero, in units of 10^-scale (integer operands)."""
    n = f"(CAST({num} AS HUGEINT) * {10 ** scale})"
    d = f"CAST({den} AS HUGEINT)"
    units = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    unit = "0." + "0" * (scale - 1) + "1" if scale else "1"
    return f"CAST(CAST({units} AS DECIMAL(30,0)) * CAST('{unit}' AS DECIMAL({scale + 1},{scale})) AS DECIMAL(24,{scale}))"


def _cents(x: str) -> str:
    return f"CAST({x} * 100 AS HUGEINT)"


# ------------------------------------------------------------- reports


MONTHLY_NET_REVENUE_SQL = """
SELECT CAST(date_trunc('month', invoice_date_utc) AS TIMESTAMP) AS mes,
       CAST(SUM(net_revenue) AS DECIMAL(24,2)) AS ventas_netas
FROM fact_sales
GROUP BY 1
ORDER BY 1
"""


def monthly_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales revenue per UTC month, ascending."""
    return reports.monthly_net_revenue(_sales(spark, folder))


def category_revenue_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Gross, returned value and return % per category, as the sales-returns join counts them."""
    return reports.category_revenue_returns(_sales(spark, folder), _returns(spark, folder), _catalog(spark, folder))


def worst_return_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories ranked by return percentage, worst first, as the sales-returns join counts them; no limit."""
    return reports.worst_return_categories(_sales(spark, folder), _returns(spark, folder), _catalog(spark, folder))


_PER_PRODUCT_TRUE = """
WITH s AS (SELECT product_code, SUM(gross_revenue) AS g FROM fact_sales GROUP BY product_code),
     r AS (SELECT product_code, SUM(return_value) AS v FROM fact_returns GROUP BY product_code),
     pp AS (SELECT s.product_code, s.g, COALESCE(r.v, 0) AS v FROM s LEFT JOIN r ON r.product_code = s.product_code)
"""

CATEGORY_REVENUE_RETURNS_TRUE_TOTALS_SQL = _PER_PRODUCT_TRUE + """,
     agg AS (SELECT c.category, SUM(pp.g) AS g, SUM(pp.v) AS v
             FROM pp LEFT JOIN catalog_products c ON c.product_code = pp.product_code
             GROUP BY c.category)
SELECT category, CAST(g AS DECIMAL(24,2)) AS revenue_bruto, CAST(v AS DECIMAL(24,2)) AS valor_devuelto,
       CASE WHEN g = 0 THEN NULL ELSE {pct} END AS pct_devolucion
FROM agg
ORDER BY revenue_bruto DESC NULLS FIRST, category NULLS LAST
""".format(pct=_half_away(f"{_cents('v')} * 100", _cents("g"), 2))


def category_revenue_returns_true_totals(spark: SparkSession, folder: str) -> DataFrame:
    """As category_revenue_returns, with each sale and return counted once."""
    return reports.category_revenue_returns(_sales(spark, folder), _returns(spark, folder),
                                            _catalog(spark, folder), fanout=False)


TOP_PRODUCTS_NET_REVENUE_SQL = """
SELECT product_code, CAST(SUM(net_revenue) AS DECIMAL(24,2)) AS revenue_neto
FROM fact_sales
GROUP BY product_code
ORDER BY revenue_neto DESC NULLS FIRST, product_code
LIMIT 10
"""


def top_products_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest stored net revenue."""
    return reports.top_products_net_revenue(_sales(spark, folder))


def top_products_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten sold products by return rate, as the sales-returns join counts it."""
    return reports.top_products_return_rate(_sales(spark, folder), _returns(spark, folder))


TOP_PRODUCTS_RETURN_RATE_TRUE_TOTALS_SQL = _PER_PRODUCT_TRUE + """
SELECT product_code, CAST(g AS DECIMAL(24,2)) AS revenue_bruto, CAST(v AS DECIMAL(24,2)) AS valor_devuelto,
       {rate} AS tasa_devolucion
FROM pp
WHERE g > 0
ORDER BY tasa_devolucion DESC NULLS FIRST, product_code
LIMIT 10
""".format(rate=_half_away(_cents("v"), _cents("g"), 4))


def top_products_return_rate_true_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten sold products by return rate, each sale and return counted once."""
    return reports.top_products_return_rate(_sales(spark, folder), _returns(spark, folder), fanout=False)


COUNTRY_TICKET_SQL = """
SELECT country, COUNT(*) AS num_transacciones,
       {ticket} AS ticket_promedio
FROM fact_sales
GROUP BY country
ORDER BY num_transacciones DESC, country NULLS LAST
""".format(ticket=_half_away(_cents("SUM(gross_revenue)"), "COUNT(gross_revenue) * 100", 2))


def country_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Sale line count and average line value per country."""
    return reports.country_ticket(_sales(spark, folder))


CUSTOMER_SEGMENTS_SQL = """
SELECT CASE WHEN customer_id = 'UNKNOWN' THEN 'sin_identificar' ELSE 'identificado' END AS segmento,
       COUNT(*) AS num_transacciones,
       {ticket} AS ticket_promedio,
       CAST(SUM(gross_revenue) AS DECIMAL(24,2)) AS revenue_total
FROM fact_sales
GROUP BY 1
""".format(ticket=_half_away(_cents("SUM(gross_revenue)"), "COUNT(gross_revenue) * 100", 2))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Identified against unidentified customers: line count, average line value and total gross."""
    return reports.customer_segments(_sales(spark, folder))


DISTINCT_PRODUCT_COUNT_SQL = """
SELECT CAST(COUNT(DISTINCT product_code) AS BIGINT) AS total_codigos_unicos FROM fact_sales
"""


def distinct_product_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct product codes among the stored sales."""
    return reports.distinct_product_count(_sales(spark, folder))


JOIN_CATALOG_SQL = """
SELECT s.sale_id, s.product_code, c.category
FROM fact_sales s LEFT JOIN catalog_products c ON c.product_code = s.product_code
"""


def join_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored sale with its product's category (NULL for codes the catalog lacks)."""
    return reports.join_catalog(_sales(spark, folder), _catalog(spark, folder))


# ------------------------------------------------------------ analytics


PRODUCT_SALES_RETURNS_SQL = """
WITH s AS (SELECT product_code, COUNT(*) AS n, SUM(gross_revenue) AS g FROM fact_sales GROUP BY product_code),
     r AS (SELECT product_code, COUNT(*) AS n, SUM(return_value) AS v FROM fact_returns GROUP BY product_code)
SELECT s.product_code, CAST(s.n AS BIGINT) AS sale_rows, CAST(COALESCE(r.n, 0) AS BIGINT) AS return_rows,
       CAST(s.g AS DECIMAL(24,2)) AS gross, CAST(COALESCE(r.v, 0) AS DECIMAL(24,2)) AS returned
FROM s LEFT JOIN r ON r.product_code = s.product_code
"""


def product_sales_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Per sold product: sale and return row counts, gross and returned value."""
    return reports.product_sales_returns(_sales(spark, folder), _returns(spark, folder))


DAILY_PRODUCT_REVENUE_SQL = """
WITH s AS (SELECT product_code, CAST(invoice_date_utc AS DATE) AS day, COUNT(*) AS n,
                  SUM(quantity) AS u, SUM(gross_revenue) AS g
           FROM fact_sales GROUP BY 1, 2),
     r AS (SELECT product_code, CAST(invoice_date_utc AS DATE) AS day, SUM(return_value) AS v
           FROM fact_returns GROUP BY 1, 2)
SELECT COALESCE(s.product_code, r.product_code) AS product_code, COALESCE(s.day, r.day) AS day,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS sale_lines, CAST(COALESCE(s.u, 0) AS BIGINT) AS units,
       CAST(COALESCE(s.g, 0) AS DECIMAL(24,2)) AS gross, CAST(COALESCE(r.v, 0) AS DECIMAL(24,2)) AS returned,
       CAST(CAST(COALESCE(s.g, 0) AS DECIMAL(24,2)) - CAST(COALESCE(r.v, 0) AS DECIMAL(24,2)) AS DECIMAL(25,2)) AS net
FROM s FULL OUTER JOIN r
  ON s.product_code IS NOT DISTINCT FROM r.product_code AND s.day IS NOT DISTINCT FROM r.day
"""


def daily_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and UTC day: sale lines, units, gross, returned value and net."""
    return analytics.daily_product_revenue(_sales(spark, folder), _returns(spark, folder))


MONTHLY_COUNTRY_REVENUE_SQL = """
WITH m AS (SELECT country, CAST(date_trunc('month', invoice_date_utc) AS DATE) AS month,
                  CAST(SUM(gross_revenue) AS DECIMAL(24,2)) AS gross, CAST(SUM(net_revenue) AS DECIMAL(24,2)) AS net
           FROM fact_sales GROUP BY 1, 2)
SELECT a.country, a.month, a.gross, a.net, b.gross AS prev_gross
FROM m a LEFT JOIN m b
  ON a.country IS NOT DISTINCT FROM b.country AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""


def monthly_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Gross and net per country and UTC month, with the previous month's gross."""
    return analytics.monthly_country_revenue(_sales(spark, folder))


CUSTOMER_RFM_SQL = """
WITH a AS (SELECT CAST(MAX(invoice_date_utc) AS DATE) + 1 AS as_of FROM fact_sales),
     s AS (SELECT regexp_replace(customer_id, '\\.0$', '') AS cid, invoice_no, invoice_date_utc, gross_revenue
           FROM fact_sales, a
           WHERE customer_id IS NOT NULL AND customer_id <> 'UNKNOWN' AND invoice_date_utc < CAST(a.as_of AS TIMESTAMP)),
     r AS (SELECT regexp_replace(customer_id, '\\.0$', '') AS cid, SUM(return_value) AS v
           FROM fact_returns, a
           WHERE customer_id IS NOT NULL AND customer_id <> 'UNKNOWN' AND invoice_date_utc < CAST(a.as_of AS TIMESTAMP)
           GROUP BY 1),
     g AS (SELECT cid, MAX(invoice_date_utc) AS last, COUNT(DISTINCT invoice_no) AS f, SUM(gross_revenue) AS m
           FROM s GROUP BY cid)
SELECT g.cid AS customer_id, CAST(date_diff('day', CAST(g.last AS DATE), a.as_of) AS INTEGER) AS recency_days,
       CAST(g.f AS BIGINT) AS frequency, CAST(g.m - COALESCE(r.v, 0) AS DECIMAL(25,2)) AS monetary
FROM g CROSS JOIN a LEFT JOIN r ON r.cid = g.cid
"""


def customer_rfm(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary value per identified customer (default as of the day after the last sale)."""
    return analytics.customer_rfm(_sales(spark, folder), _returns(spark, folder), as_of)


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT regexp_replace(customer_id, '\\.0$', '') AS cid,
                           CAST(date_trunc('month', invoice_date_utc) AS DATE) AS month
           FROM fact_sales
           WHERE customer_id IS NOT NULL AND customer_id <> 'UNKNOWN' AND invoice_date_utc IS NOT NULL),
     f AS (SELECT cid, MIN(month) AS cohort_month FROM a GROUP BY cid),
     c AS (SELECT f.cohort_month,
                  CAST((year(a.month) * 12 + month(a.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month))
                       AS INTEGER) AS months_since,
                  COUNT(*) AS customers
           FROM a JOIN f ON a.cid = f.cid GROUP BY 1, 2),
     s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT c.cohort_month, c.months_since, CAST(c.customers AS BIGINT) AS customers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, {rate} AS retention
FROM c JOIN s ON s.cohort_month = c.cohort_month
""".format(rate=_half_away("c.customers", "s.cohort_size", 4))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per first-purchase month of identified customers: how many buy again each later month."""
    return analytics.customer_cohort_retention(_sales(spark, folder))


CUSTOMER_PURCHASE_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT regexp_replace(customer_id, '\\.0$', '') AS cid, CAST(invoice_date_utc AS DATE) AS day
           FROM fact_sales
           WHERE customer_id IS NOT NULL AND customer_id <> 'UNKNOWN' AND invoice_date_utc IS NOT NULL),
     g AS (SELECT cid, day, date_diff('day', LAG(day) OVER (PARTITION BY cid ORDER BY day), day) AS gap FROM d),
     p AS (SELECT cid, COUNT(*) AS n, MIN(day) AS first_day, MAX(day) AS last_day, MAX(gap) AS max_gap
           FROM g GROUP BY cid)
SELECT cid AS customer_id, CAST(n AS BIGINT) AS purchase_days, first_day, last_day,
       CASE WHEN n > 1 THEN {mean} END AS mean_gap_days,
       CAST(max_gap AS INTEGER) AS max_gap_days
FROM p
""".format(mean=_half_away("date_diff('day', first_day, last_day)", "(n - 1)", 4))


def customer_purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per identified customer: purchase days, first and last, mean and longest gap between them."""
    return analytics.customer_purchase_intervals(_sales(spark, folder))


INVOICE_TOTALS_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY invoice_no, source_dataset
                               ORDER BY invoice_date_utc, product_code, customer_id, country) AS rn
  FROM fact_sales)
SELECT invoice_no, source_dataset, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(gross_revenue) AS DECIMAL(24,2)) AS gross, CAST(COUNT(DISTINCT product_code) AS BIGINT) AS products,
       MIN(invoice_date_utc) AS invoice_time,
       MAX(CASE WHEN rn = 1 THEN customer_id END) AS customer_id,
       MAX(CASE WHEN rn = 1 THEN country END) AS country
FROM ranked
GROUP BY invoice_no, source_dataset
"""


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice: lines, units, gross, distinct products and its first line's time, customer and country."""
    return analytics.invoice_totals(_sales(spark, folder))


UNMATCHED_RETURNS_SQL = """
SELECT r.return_id, r.customer_id, r.product_code, r.return_value
FROM fact_returns r
WHERE r.customer_id IS NOT NULL AND r.customer_id <> 'UNKNOWN'
  AND NOT EXISTS (SELECT 1 FROM fact_sales s
                  WHERE s.customer_id = r.customer_id AND s.product_code = r.product_code
                    AND s.invoice_date_utc <= r.invoice_date_utc)
"""


def unmatched_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Returns of identified customers with no sale of that product to them at or before the return."""
    return analytics.unmatched_returns(_sales(spark, folder), _returns(spark, folder))


RETURN_RATE_BY_COUNTRY_SQL = """
WITH s AS (SELECT country, SUM(gross_revenue) AS g FROM fact_sales GROUP BY country),
     r AS (SELECT country, SUM(return_value) AS v FROM fact_returns GROUP BY country),
     j AS (SELECT COALESCE(s.country, r.country) AS country,
                  CAST(COALESCE(s.g, 0) AS DECIMAL(24,2)) AS gross, CAST(COALESCE(r.v, 0) AS DECIMAL(24,2)) AS returned
           FROM s FULL OUTER JOIN r ON s.country IS NOT DISTINCT FROM r.country)
SELECT country, gross, returned, CASE WHEN gross = 0 THEN NULL ELSE {rate} END AS rate
FROM j
""".format(rate=_half_away(_cents("returned"), _cents("gross"), 4))


def return_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Returned value over gross per country, each sale and return counted once."""
    return analytics.return_rate_by_country(_sales(spark, folder), _returns(spark, folder))


CATEGORY_MONTHLY_RETURN_RATE_SQL = """
WITH s AS (SELECT product_code, CAST(date_trunc('month', invoice_date_utc) AS DATE) AS month,
                  SUM(gross_revenue) AS g
           FROM fact_sales GROUP BY 1, 2),
     r AS (SELECT product_code, CAST(date_trunc('month', invoice_date_utc) AS DATE) AS month,
                  SUM(return_value) AS v
           FROM fact_returns GROUP BY 1, 2),
     pm AS (SELECT COALESCE(s.product_code, r.product_code) AS product_code, COALESCE(s.month, r.month) AS month,
                   s.g, r.v
            FROM s FULL OUTER JOIN r
              ON s.product_code IS NOT DISTINCT FROM r.product_code AND s.month IS NOT DISTINCT FROM r.month),
     j AS (SELECT c.category, pm.month,
                  CAST(COALESCE(SUM(pm.g), 0) AS DECIMAL(24,2)) AS gross,
                  CAST(COALESCE(SUM(pm.v), 0) AS DECIMAL(24,2)) AS returned
           FROM pm LEFT JOIN catalog_products c ON c.product_code = pm.product_code
           GROUP BY 1, 2)
SELECT category, month, gross, returned, CASE WHEN gross = 0 THEN NULL ELSE {rate} END AS rate
FROM j
""".format(rate=_half_away(_cents("returned"), _cents("gross"), 4))


def category_monthly_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Returned value over gross per product category and UTC month, each sale and return counted once."""
    return analytics.category_monthly_return_rate(_sales(spark, folder), _returns(spark, folder),
                                                  _catalog(spark, folder))


PRODUCT_PRICE_HISTORY_SQL = """
WITH p AS (SELECT product_code, unit_price, MIN(invoice_date_utc) AS first_seen, MAX(invoice_date_utc) AS last_seen,
                  COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units
           FROM fact_sales GROUP BY 1, 2)
SELECT product_code, unit_price, first_seen, last_seen, lines, units,
       CAST(ROW_NUMBER() OVER (PARTITION BY product_code
                               ORDER BY first_seen ASC NULLS LAST, unit_price ASC NULLS LAST) AS INTEGER) AS price_seq
FROM p
"""


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's distinct unit prices with when each was first and last seen."""
    return analytics.product_price_history(_sales(spark, folder))


def approx_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct product codes sold."""
    return analytics.approx_distinct_products(_sales(spark, folder))


def approx_distinct_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct identified customers per country."""
    return analytics.approx_distinct_customers_by_country(_sales(spark, folder))


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale line value per country."""
    return analytics.approx_ticket_quantiles(_sales(spark, folder))


HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_code, CAST(SUM(quantity) AS BIGINT) AS est_units
FROM fact_sales
GROUP BY product_code
ORDER BY est_units DESC, product_code
LIMIT 20
"""


def heavy_hitter_products(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k products sold in the most units."""
    return analytics.heavy_hitter_products(_sales(spark, folder), k)


SAMPLE_SEED = 20240101


def sample_lines_by_country(spark: SparkSession, folder: str, fraction: float = 0.01,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible 1% Bernoulli sample of sale lines, the same rate in every country."""
    return analytics.sample_by_key(_sales(spark, folder), "sale_id", fraction, seed)


PRODUCT_PAIR_SUPPORT_SQL = """
WITH b AS (SELECT DISTINCT invoice_no, source_dataset, product_code FROM fact_sales WHERE product_code IS NOT NULL),
     n AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT invoice_no, source_dataset FROM b)),
     p AS (SELECT x.product_code AS product_a, y.product_code AS product_b, COUNT(*) AS invoices
           FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.source_dataset IS NOT DISTINCT FROM y.source_dataset
                            AND x.product_code < y.product_code
           GROUP BY 1, 2 HAVING COUNT(*) >= 50)
SELECT product_a, product_b, CAST(invoices AS BIGINT) AS invoices, CAST(invoices AS DOUBLE) / n.n AS support
FROM p, n
"""


def product_pair_support(spark: SparkSession, folder: str, min_invoices: int = 50) -> DataFrame:
    """Product pairs bought together in at least `min_invoices` invoices, with their support."""
    return analytics.product_pair_support(_sales(spark, folder), min_invoices)


def frequent_itemsets(spark: SparkSession, folder: str, share: float = 0.002) -> DataFrame:
    """All product sets bought together in at least `share` of baskets (rounded up)."""
    sales = _sales(spark, folder)
    n = analytics.baskets(sales).count()
    min_count = max(1, math.ceil(Fraction(str(share)) * n))
    return analytics.frequent_itemsets(sales, min_count)


# ------------------------------------------------------ warehouse checks


CHECK_CONSTRAINTS_SQL = """
WITH s AS (SELECT * FROM fact_sales), r AS (SELECT * FROM fact_returns),
rules AS (
  SELECT 'sales' AS table_name, sale_id AS row_id, rule FROM s, (VALUES
     ('invoice_no:not_null'), ('product_code:not_null'), ('quantity:not_null'), ('unit_price:not_null'),
     ('gross_revenue:not_null'), ('invoice_date_utc:not_null'), ('process_date:not_null'),
     ('quantity:positive'), ('unit_price:positive'), ('invoice_no:max_length_50'), ('product_code:max_length_50'),
     ('customer_id:max_length_50'), ('source_dataset:max_length_50'), ('country:max_length_100')) v(rule)
  WHERE CASE rule
     WHEN 'invoice_no:not_null' THEN invoice_no IS NULL WHEN 'product_code:not_null' THEN product_code IS NULL
     WHEN 'quantity:not_null' THEN quantity IS NULL WHEN 'unit_price:not_null' THEN unit_price IS NULL
     WHEN 'gross_revenue:not_null' THEN gross_revenue IS NULL
     WHEN 'invoice_date_utc:not_null' THEN invoice_date_utc IS NULL
     WHEN 'process_date:not_null' THEN process_date IS NULL
     WHEN 'quantity:positive' THEN quantity <= 0 WHEN 'unit_price:positive' THEN unit_price <= 0
     WHEN 'invoice_no:max_length_50' THEN length(invoice_no) > 50
     WHEN 'product_code:max_length_50' THEN length(product_code) > 50
     WHEN 'customer_id:max_length_50' THEN length(customer_id) > 50
     WHEN 'source_dataset:max_length_50' THEN length(source_dataset) > 50
     WHEN 'country:max_length_100' THEN length(country) > 100 END
  UNION ALL
  SELECT 'returns', return_id, rule FROM r, (VALUES
     ('invoice_no:not_null'), ('product_code:not_null'), ('quantity_returned:not_null'),
     ('invoice_date_utc:not_null'), ('process_date:not_null'), ('quantity_returned:positive'),
     ('invoice_no:max_length_50'), ('product_code:max_length_50'), ('customer_id:max_length_50'),
     ('source_dataset:max_length_50'), ('country:max_length_100')) v(rule)
  WHERE CASE rule
     WHEN 'invoice_no:not_null' THEN invoice_no IS NULL WHEN 'product_code:not_null' THEN product_code IS NULL
     WHEN 'quantity_returned:not_null' THEN quantity_returned IS NULL
     WHEN 'invoice_date_utc:not_null' THEN invoice_date_utc IS NULL
     WHEN 'process_date:not_null' THEN process_date IS NULL
     WHEN 'quantity_returned:positive' THEN quantity_returned <= 0
     WHEN 'invoice_no:max_length_50' THEN length(invoice_no) > 50
     WHEN 'product_code:max_length_50' THEN length(product_code) > 50
     WHEN 'customer_id:max_length_50' THEN length(customer_id) > 50
     WHEN 'source_dataset:max_length_50' THEN length(source_dataset) > 50
     WHEN 'country:max_length_100' THEN length(country) > 100 END
  UNION ALL
  SELECT 'sales', sale_id, 'duplicate_key' FROM (
     SELECT sale_id, ROW_NUMBER() OVER (PARTITION BY invoice_no, product_code, invoice_date_utc, source_dataset
                                        ORDER BY sale_id) AS rn FROM s WHERE sale_id IS NOT NULL) WHERE rn > 1
  UNION ALL
  SELECT 'returns', return_id, 'duplicate_key' FROM (
     SELECT return_id, ROW_NUMBER() OVER (PARTITION BY invoice_no, product_code, invoice_date_utc, source_dataset
                                          ORDER BY return_id) AS rn FROM r WHERE return_id IS NOT NULL) WHERE rn > 1)
SELECT table_name, CAST(row_id AS BIGINT) AS row_id, rule FROM rules
"""


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Every constraint violation in the stored sales and returns."""
    return wh.check_constraints(_sales(spark, folder), SALES_TABLE).unionByName(
        wh.check_constraints(_returns(spark, folder), RETURNS_TABLE)
    )


def latest_process_date(df: DataFrame) -> dt.date:
    """The most recent run date stored in a fact table (a one-value aggregate)."""
    return df.agg(F.max("process_date")).first()[0]


DELETE_PROCESS_DATE_SQL = """
SELECT * FROM fact_sales
WHERE process_date IS DISTINCT FROM (SELECT MAX(process_date) FROM fact_sales)
"""


def delete_process_date(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Stored sales without the rows written by a run date (default: the latest stored run)."""
    sales = _sales(spark, folder)
    return wh.delete_process_date(sales, run_date or latest_process_date(sales))


DELETE_PROCESS_DATE_SOURCE_SQL = """
SELECT * FROM fact_sales
WHERE NOT (process_date IS NOT DISTINCT FROM (SELECT MAX(process_date) FROM fact_sales)
           AND source_dataset IS NOT DISTINCT FROM 'online_retail_ii')
"""


def delete_process_date_source(spark: SparkSession, folder: str, run_date: dt.date | None = None,
                               source: str | None = "online_retail_ii") -> DataFrame:
    """Stored sales without one source's rows of a run date (default: the latest run, history feed)."""
    sales = _sales(spark, folder)
    return wh.delete_process_date_source(sales, run_date or latest_process_date(sales), source)


CLUSTERED_LAYOUT_SQL = """
SELECT *, CAST(date_trunc('month', invoice_date_utc) AS DATE) AS invoice_month FROM fact_sales
"""


def clustered_layout(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the sales table split by invoice month and sorted by product and country; read it back."""
    path = out_folder or scratch_dir(spark, "sales_by_month")
    laid_out = wh.clustered_layout(_sales(spark, folder))
    publish_table(laid_out, path, partition_by=["invoice_month"])
    cols = [*SALES_TABLE.columns, "invoice_month"]
    return read_table(spark, path).select(*cols)


RECOMMEND_PRODUCTS_SQL = """
WITH item AS (SELECT DISTINCT invoice_no, source_dataset, product_code FROM fact_sales),
     pair AS (SELECT a.product_code, b.product_code AS companion, COUNT(*) AS shared
              FROM item a JOIN item b ON a.invoice_no = b.invoice_no AND a.source_dataset IS NOT DISTINCT FROM b.source_dataset
                                     AND a.product_code <> b.product_code
              GROUP BY ALL),
     near AS (SELECT * FROM pair QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY shared DESC, companion) <= 20),
     bought AS (SELECT DISTINCT regexp_replace(customer_id, '\\.0$', '') AS customer_id, product_code
                FROM fact_sales WHERE customer_id <> 'UNKNOWN'),
     scored AS (SELECT customer_id, companion AS product_code, CAST(SUM(shared) AS BIGINT) AS score
                FROM bought JOIN near USING (product_code) GROUP BY ALL),
     fresh AS (SELECT * FROM scored ANTI JOIN bought USING (customer_id, product_code))
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_code) AS INTEGER) AS rank,
       product_code, score
FROM fresh QUALIFY rank <= 10
"""


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each identified customer to buy next: those most often bought together with theirs."""
    return customers.recommend_products(_sales(spark, folder))


def customer_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Identified customers in groups of similar recency, frequency and spending."""
    return customers.customer_clusters(customer_rfm(spark, folder), k)
