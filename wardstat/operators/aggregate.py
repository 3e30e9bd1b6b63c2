"""Grouped counts, rates, rare-label bucketing and table-wide bounds.

All of these plan as partial + final hash aggregates, so a hot group key (one
department holding half the rows, say) is collapsed map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.measures import percent


def volume(df: DataFrame, by: Sequence[str], name: str = "total_visits") -> DataFrame:
    """Row count per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """Mean of non-NULL values where each row stands for `weight` rows; NULL if none."""
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.try_divide(F.sum(v * w), F.sum(F.when(v.isNotNull(), w)))


def with_rates(
    df: DataFrame, rates: Mapping[str, tuple[str, str]], scale: int = 1
) -> DataFrame:
    """Add `name = round(count / total * 100, scale)` for each (count, total) pair."""
    return df.withColumns({name: percent(k, n, scale) for name, (k, n) in rates.items()})


def min_support(df: DataFrame, count_col: str, n: int) -> DataFrame:
    """Keep groups of at least `n` rows (a HAVING clause)."""
    return df.where(F.col(count_col) >= F.lit(n))


def bucket_rare(
    df: DataFrame,
    label: str,
    count_col: str,
    below: int,
    other: str = "Other",
    name: str | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Relabel groups with fewer than `below` rows as `other`, then sum once more.

    A NULL label is a group like any other: it becomes `other` when small and
    stays NULL otherwise. Exactly `below` rows is kept; `other` may itself be small.
    """
    out = name or f"{label}_bucketed"
    relabelled = df.withColumn(
        out, F.when(F.col(count_col) < F.lit(below), F.lit(other)).otherwise(F.col(label))
    )
    return relabelled.groupBy(*within, out).agg(F.sum(count_col).cast("bigint").alias(count_col))


def bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the minimum and maximum of each column (`<c>_min`, `<c>_max`)."""
    aggs: list[Column] = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return df.agg(*aggs)


def rollup_rate(
    df: DataFrame,
    by: Sequence[str],
    numerator: str,
    denominator: str,
    rate: str,
    scale: int = 1,
) -> DataFrame:
    """Coarser rate from stored counts: sum(numerator) / sum(denominator) * 100.

    Never averages stored rates, which would weight small and large groups alike.
    """
    summed = df.groupBy(*by).agg(
        F.sum(denominator).cast("bigint").alias(denominator),
        F.sum(numerator).cast("bigint").alias(numerator),
    )
    return summed.withColumn(rate, percent(numerator, denominator, scale))
