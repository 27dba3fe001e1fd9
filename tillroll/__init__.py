"""Retail invoice analytics on Spark.

Reads invoice-line feeds with differing layouts, standardizes and
deduplicates them, separates sales from returns, sets invalid lines aside with
a reason, values and nets revenue, derives a product catalog, loads a
warehouse idempotently and reports on it, all as DataFrame operations.
"""
