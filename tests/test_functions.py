"""Field-level cleaning rules on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.dates import DAY_FIRST, ISO, local_to_utc, ntz_literal, parse_wall_clock, seconds_between, utc_of_instant
from tillroll.functions.numbers import to_decimal
from tillroll.functions.text import MISSING_TOKENS, fill_unknown, normalize_code, null_if_missing


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_are_exact(spark):
    got = one_col(spark, [*MISSING_TOKENS, "na", " NA", "NA ", "0", "none"], null_if_missing)
    assert got[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert got[len(MISSING_TOKENS):] == ["na", " NA", "NA ", "0", "none"]


def test_normalize_code(spark):
    got = one_col(spark, [" x1 ", "\tab ", "gift voucher", "straße", "  ", None, "00123"], normalize_code)
    assert got == ["X1", "AB", "GIFT VOUCHER", "STRASSE", "", None, "00123"]


def test_fill_unknown(spark):
    got = one_col(spark, [None, "", "NA", "nan", " ", "\t", "12345.0", " 12 "], fill_unknown)
    assert got == ["UNKNOWN"] * 6 + ["12345.0", " 12 "]


def test_day_first_dates(spark):
    vals = ["10/1/2011 10:00", " 1/7/2011 0:30 ", "01/07/2011 00:30:15", "31/02/2022 10:00", "junk", "NaT",
            "", None, "2011-01-10 10:00:00", "10/1/2011 10:00:60", "10/1/2011 24:00", "10/1/11 10:00"]
    got = one_col(spark, vals, lambda c: parse_wall_clock(c, (DAY_FIRST, ISO)))
    assert got == [dt.datetime(2011, 1, 10, 10), dt.datetime(2011, 7, 1, 0, 30), dt.datetime(2011, 7, 1, 0, 30, 15),
                   None, None, None, None, None, dt.datetime(2011, 1, 10, 10), None, None, None]


def test_iso_dates_only_for_history_feed(spark):
    got = one_col(spark, ["2011-01-10 10:00:00", "10/1/2011 10:00", "2011-1-10 10:00:00"],
                  lambda c: parse_wall_clock(c, (ISO,)))
    assert got == [dt.datetime(2011, 1, 10, 10), None, None]


def test_london_gap_and_overlap(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2011, 3, 27, 1, 30),), (dt.datetime(2011, 10, 30, 1, 30),), (dt.datetime(2011, 10, 30, 0, 59),),
         (dt.datetime(2011, 10, 30, 2, 0),), (dt.datetime(2011, 6, 1, 12, 0),), (dt.datetime(2011, 1, 10, 10, 0),),
         (dt.datetime(2011, 3, 27, 2, 0),)],
        "w timestamp_ntz",
    )
    want = [None, None, dt.datetime(2011, 10, 29, 23, 59), dt.datetime(2011, 10, 30, 2, 0),
            dt.datetime(2011, 6, 1, 11, 0), dt.datetime(2011, 1, 10, 10, 0), dt.datetime(2011, 3, 27, 1, 0)]
    for zone in ("UTC", "Europe/London", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert [r[0] for r in df.select(local_to_utc("w")).collect()] == want
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_decimals(spark):
    vals = ["6.0", "-2", "0.001", "2.5", " 12 ", "x", "1O", "?", "NaN", "", "1e5", "Infinity", "+3", ".5", None]
    got = one_col(spark, vals, lambda c: to_decimal(c, "decimal(16,6)"))
    assert got == [Decimal("6"), Decimal("-2"), Decimal("0.001"), Decimal("2.5"), Decimal("12"), None, None, None,
                   None, None, None, None, Decimal("3"), Decimal("0.5"), None]


def test_instants_read_the_same_in_any_session_zone(spark):
    # 01:30 London time came twice on 30 October 2022; the second was 01:30 UTC.
    df = spark.range(1).select(F.timestamp_micros(F.lit(1667093400500000)).alias("landed"))
    start = ntz_literal(dt.datetime(2022, 9, 30, 1, 30))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/London", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_of_instant("landed").cast("string"), seconds_between(start, utc_of_instant("landed"))).first()
            assert tuple(row) == ("2022-10-30 01:30:00.5", Decimal("2592000.5")), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
