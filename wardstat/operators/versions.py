"""Latest and first versions of keyed records, as an aggregate.

`max(struct(order..., values...))` is combined map-side. Spark sorts the rows by key
within each task, but a key with millions of versions sends only one row per map task
(and per distinct value, where these are counted) through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_versions(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    *,
    latest: str | None = "latest",
    first: str | None = None,
    distinct_count: tuple[str, str] | None = None,
) -> DataFrame:
    """One row per key with struct columns holding the latest and/or first version.

    Versions are ordered by `order` (e.g. ingested_at, then file_id), then by the
    values themselves, so ties are broken deterministically. `distinct_count`
    = (column, name) adds the number of distinct values of a column per key.
    """
    fields = [F.col(c) for c in (*order, *values)]
    aggs = []
    if latest:
        aggs.append(F.max(F.struct(*fields)).alias(latest))
    if first:
        aggs.append(F.min(F.struct(*fields)).alias(first))
    if distinct_count:
        col, name = distinct_count
        aggs.append(F.count_distinct(col).alias(name))
    return df.groupBy(key).agg(*aggs)
