"""Column expressions built only from Spark built-ins (JVM-side, codegen friendly)."""

from wardstat.functions.text import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    fill_missing,
    fold_text,
    is_decimal_text,
    is_integer_text,
    parse_decimal,
    parse_integer,
    standardize_text,
    trim_spaces,
)
from wardstat.functions.measures import (
    weighted_count,
    any_readmission,
    count_true,
    half_up,
    percent,
    readmitted_within_30_days,
)

__all__ = [
    "DECIMAL_TEXT",
    "INTEGER_TEXT",
    "any_readmission",
    "count_true",
    "fill_missing",
    "fold_text",
    "half_up",
    "is_decimal_text",
    "is_integer_text",
    "parse_decimal",
    "parse_integer",
    "percent",
    "readmitted_within_30_days",
    "standardize_text",
    "trim_spaces",
    "weighted_count",
]
