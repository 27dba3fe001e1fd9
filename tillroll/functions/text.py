"""Text column expressions shared by every cleaning step.

All of them are built from `pyspark.sql.functions`, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that CSV feeds use for "no value". They are compared exactly
# (case-sensitive) and become SQL NULL. These are the default missing-value
# markers of the pandas CSV reader, which produced the feeds' first consumers.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# White space of any Unicode kind (tab, no-break space...). Trimming single characters takes a fraction of a pattern's time.
_SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"
_PADDED = r"(?U)^\s|\s$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str) -> Column:
    """NULL when the text is a missing-value token, otherwise the text unchanged."""
    c = col_of(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.btrim(col_of(c), F.lit(_SPACES))


def is_blank(c: Column | str) -> Column:
    """True for text made only of white space (the empty string included)."""
    return strip_ws(c) == ""


def is_padded(c: Column | str) -> Column:
    """True for text that starts or ends with white space."""
    return col_of(c).rlike(_PADDED)


def normalize_code(c: Column | str) -> Column:
    """Product code as stored: stripped and upper-cased by full Unicode rules.

    NULL stays NULL and a blank code becomes the empty string.
    """
    return F.upper(strip_ws(c))


def fill_unknown(c: Column | str, unknown: str = "UNKNOWN") -> Column:
    """Customer id: `unknown` when missing or blank, else the raw text untouched."""
    c = col_of(c)
    return F.when(null_if_missing(c).isNull() | is_blank(c), F.lit(unknown)).otherwise(c)
