"""Outcome predicates, conditional counts, rates and rounding.

Rounding uses Spark's ROUND (half-up on the double's decimal text form), never
BROUND, and rates keep the order count / total * 100 before rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome codes as they appear in the readmitted field.
READMIT_WITHIN_30 = "<30"
NOT_READMITTED = "NO"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readmitted_within_30_days(c: str | Column = "readmitted") -> Column:
    """Exactly '<30'. NULL and variants such as '<30 ' do not match."""
    return _col(c) == F.lit(READMIT_WITHIN_30)


def any_readmission(c: str | Column = "readmitted") -> Column:
    """Any non-NULL outcome other than exactly 'NO' ('no', '', junk all count)."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit(NOT_READMITTED))


def count_true(predicate: Column) -> Column:
    """Rows where the predicate is true; NULL counts as false; 0 over no rows."""
    return F.count_if(predicate)


def weighted_count(predicate: Column, weight: str | Column) -> Column:
    """Sum of weights where the predicate holds; 0 over no rows."""
    return F.coalesce(F.sum(F.when(predicate, _col(weight))), F.lit(0)).cast("bigint")


def half_up(c: str | Column, scale: int) -> Column:
    """Round half-up to `scale` places; the result stays a double."""
    return F.round(_col(c), scale)


def percent(count: str | Column, total: str | Column, scale: int = 1) -> Column:
    """count / total * 100 rounded half-up; NULL when total is 0 or NULL."""
    return F.round(F.try_divide(_col(count), _col(total)) * F.lit(100), scale)
