"""Date and time expressions: strict wall-clock parsing and zone conversion.

The result never depends on the session time zone, impossible dates (31
February) give NULL instead of raising under ANSI mode, and nothing runs in
Python. All functions used here compile to Java code: those that take a lambda
don't, and took most of the time of cleaning a line.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import col_of, strip_ws

# Supported invoice-date layouts, by the pattern name a feed declares: a regex
# the whole text must match, and its groups in the order of an ISO timestamp.
# Seconds may be absent.
DAY_FIRST = "d/M/yyyy H:mm[:ss]"
ISO = "yyyy-MM-dd HH:mm:ss"

_LAYOUTS = {
    DAY_FIRST: (r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{2}(?::\d{2})?)$", "$3-$2-$1 $4"),
    ISO: (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", None),
}

LONDON = "Europe/London"


def parse_wall_clock(text: Column | str, layouts: Iterable[str]) -> Column:
    """Wall-clock TIMESTAMP_NTZ from raw text, trying `layouts` in order.

    The text is stripped first; missing-value tokens and text that fits no
    layout or names an impossible date give NULL.
    """
    return parse_stripped(strip_ws(text), layouts)


def parse_stripped(text: Column | str, layouts: Iterable[str]) -> Column:
    """`parse_wall_clock` of text that is stripped already."""
    stripped = col_of(text)
    options = []
    for layout in layouts:
        pattern, as_iso = _LAYOUTS[layout]
        iso = F.regexp_replace(stripped, pattern, as_iso) if as_iso else stripped
        options.append(F.when(stripped.rlike(pattern), iso.try_cast("timestamp_ntz")))
    return F.coalesce(*options)


def local_to_utc(wall: Column | str, zone: str = LONDON) -> Column:
    """UTC instant (as TIMESTAMP_NTZ) of a wall-clock time in `zone`.

    A wall time that does not exist (spring-forward gap) or exists twice
    (autumn overlap) gives NULL. `to_utc_timestamp` silently resolves both, so
    the result is kept only if converting it back gives the same wall time and
    no instant one hour earlier or later shows the same wall time. This holds
    for zones whose shifts are one hour, as London's are. The clock is read as
    whole seconds since 1970, so the session time zone plays no part.
    """
    wall = col_of(wall)
    seconds = (wall - ntz_literal(dt.date(1970, 1, 1))).cast("interval second").cast("bigint")
    clock = F.timestamp_seconds(seconds)
    utc = F.unix_seconds(F.to_utc_timestamp(clock, zone))

    def shown(at: Column) -> Column:
        return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(at), zone))

    once = (shown(utc) == seconds) & (shown(utc - 3600) != seconds) & (shown(utc + 3600) != seconds)
    return F.when(once, wall - F.expr("INTERVAL '1' SECOND") * (seconds - utc))


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal with exactly this wall time.

    Built from text: a Python datetime literal would pass through the Python
    process's and the session's time zones on its way in.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_of_instant(instant: Column | str) -> Column:
    """UTC time (as TIMESTAMP_NTZ) of an instant; the session's time zone plays no part, not even in an hour that it repeats."""
    return ntz_literal(dt.date(1970, 1, 1)) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(col_of(instant))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds, with their fraction, from one TIMESTAMP_NTZ to another."""
    return (col_of(end) - col_of(start)).cast("interval second").cast("decimal(18,6)")


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a zone-less UTC timestamp."""
    return col_of(ts).cast("date")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a DATE."""
    return F.trunc(col_of(ts).cast("date"), "month")
