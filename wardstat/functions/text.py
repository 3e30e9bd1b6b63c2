"""Text cleaning and parsing expressions.

Landed extracts carry every field as text, with padding, sentinels ('?') and
junk mixed in. Spark's own casts are more lenient than the cleaning rules here
(they trim tabs and accept '1.0' as a double), so every parse is gated by an
explicit pattern that allows only U+0020 spaces around the number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and digits, optionally padded with U+0020 spaces.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Decimal text: integer or fixed-point number, optionally padded with U+0020 spaces.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"

# Characters removed around a value when comparing spellings: space, tab, no-break space.
FOLD_PADDING = "[ \t\u00a0]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.trim(_col(c))


def is_integer_text(c: str | Column) -> Column:
    return _col(c).rlike(INTEGER_TEXT)


def is_decimal_text(c: str | Column) -> Column:
    return _col(c).rlike(DECIMAL_TEXT)


def parse_integer(c: str | Column, type_name: str = "int") -> Column:
    """Integer text to an integer type; anything else ('1.0', '?', overflow) is NULL."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_TEXT), F.trim(col).try_cast(type_name))


def parse_decimal(c: str | Column) -> Column:
    """Decimal-number text to double; anything else ('4 days', '?') is NULL."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_TEXT), F.trim(col).try_cast("double"))


def standardize_text(
    c: str | Column, sentinels: Sequence[str] = ("?",), fill: str = "Unknown"
) -> Column:
    """NULL or an exact sentinel becomes `fill`; any other value is space-trimmed.

    The sentinel test runs before the trim, so ' ? ' becomes '?', not `fill`.
    """
    col = _col(c)
    missing = col.isNull()
    if sentinels:
        missing = missing | col.isin(*sentinels)
    return F.when(missing, F.lit(fill)).otherwise(F.trim(col))


def fill_missing(c: str | Column, fill: str = "Unknown") -> Column:
    """NULL becomes `fill`; other values are space-trimmed ('?' is kept)."""
    return F.coalesce(F.trim(_col(c)), F.lit(fill))


def fold_text(c: str | Column) -> Column:
    """Case- and padding-insensitive form of a spelling, used to find variants."""
    return F.lower(F.regexp_replace(_col(c), f"^{FOLD_PADDING}+|{FOLD_PADDING}+\\z", ""))
