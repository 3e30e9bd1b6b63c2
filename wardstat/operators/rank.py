"""Sorting and top-k with explicit tie-breakers and NULL placement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first `k` rows in the given order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)
