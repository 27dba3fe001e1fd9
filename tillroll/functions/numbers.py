"""Exact numeric coercion and rounding.

Money and quantities stay decimal end to end: doubles would turn the text
"NaN" into a number that compares greater than zero, and would make half-cent
rounding depend on binary representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import col_of, strip_ws

# A plain finite decimal: optional sign, digits with an optional fraction.
_PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

QUANTITY_TYPE = "decimal(16,6)"
PRICE_TYPE = "decimal(20,6)"
EXACT_MONEY = "decimal(38,12)"


def to_decimal(text: Column | str, dtype: str) -> Column:
    """Decimal value of stripped text; NULL unless it is a plain finite number.

    Junk such as `x`, `1O`, `?`, `NaN`, exponents or an empty string gives NULL,
    and so does a value too wide for `dtype`.
    """
    return stripped_to_decimal(strip_ws(text), dtype)


def stripped_to_decimal(text: Column | str, dtype: str) -> Column:
    """`to_decimal` of text that is stripped already; a column is stripped once, an expression for each use."""
    t = col_of(text)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast(dtype))


def round_half_away(c: Column | str, scale: int, dtype: str) -> Column:
    """Round to `scale` places, halves away from zero, then narrow to `dtype`.

    A value that does not fit `dtype` becomes NULL, so callers can tell an
    overflow apart from a real value.
    """
    return F.round(col_of(c), scale).try_cast(dtype)


def ratio(numerator: Column, denominator: Column, scale: int, dtype: str = "decimal(24,4)") -> Column:
    """numerator / denominator rounded once, half away from zero; NULL on a zero denominator.

    Operands that fit decimal(24,2) are divided as such, which leaves the
    quotient enough fractional digits for a single correct rounding; larger
    ones keep six digits before the rounding.
    """
    def divided(kind: str) -> Column:
        n, d = numerator.try_cast(kind), denominator.try_cast(kind)
        return F.round(F.try_divide(n, F.when(d != 0, d)), scale).try_cast(dtype)

    return F.coalesce(divided("decimal(24,2)"), divided("decimal(38,2)"))
