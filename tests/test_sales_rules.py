"""How lines become sales, returns and rejects, against plain Python over the same deduplicated lines."""

from __future__ import annotations

from collections import Counter

from tillroll.plans import feed_jobs

REASONS = ("unit_price <= 0 en venta", "fecha invalida o no convertible a UTC", "product_code vacio", "quantity invalida")


def reason(r):
    if r.quantity is None:
        return REASONS[3]
    if r.quantity > 0:
        failed = (r.unit_price is not None and r.unit_price <= 0, r.invoice_date_utc is None, not r.product_code)
        return next((text for text, fails in zip(REASONS, failed) if fails), None)
    return None


def line(r):
    return r.source_dataset, r.invoice_no, r.product_code, r.invoice_date_utc, r.quantity, r.unit_price


def test_sales_returns_and_rejects(spark, sf01):
    rows = feed_jobs.dedup_by_priority(spark, sf01).collect()
    found = lambda job: Counter(map(line, job(spark, sf01).collect()))
    sales = [r for r in rows if r.quantity is not None and r.quantity > 0]
    assert found(feed_jobs.split_sales) == Counter(map(line, sales))
    assert found(feed_jobs.valid_sales) == Counter(line(r) for r in sales if reason(r) is None)

    returns = feed_jobs.split_returns(spark, sf01).collect()
    assert Counter(map(line, returns)) == Counter(line(r) for r in rows if r.quantity is not None and r.quantity <= 0)
    assert all(r.quantity_returned == -r.quantity for r in returns)

    rejected = feed_jobs.rejected_sales(spark, sf01).collect()
    assert Counter((line(r), r.reason) for r in rejected) == Counter((line(r), reason(r)) for r in sales if reason(r))
    lines, units = Counter(), Counter()
    for r in rows:
        if reason(r):
            lines[r.source_dataset, reason(r)] += 1
            units[r.source_dataset, reason(r)] += r.quantity or 0
    assert {text for _, text in lines} == set(REASONS)
    summary = {(r.source_dataset, r.reason): r for r in feed_jobs.reject_reason_summary(spark, sf01).collect()}
    assert {k: r.rejected_lines for k, r in summary.items()} == lines
    assert all((r.rejected_units or 0) == units[k] for k, r in summary.items())
