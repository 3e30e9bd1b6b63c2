"""Exact 2-D dominance counts without emitting pairs.

For every row f, count the rows g with x_g < x_f and y_g > y_f (both strict).
A self-join on those inequalities emits every qualifying pair, which grows with
the square of the input. Here both axes are cut into value buckets at
approximate quantiles, and each pair falls in exactly one of three places:

* x-bucket of g below f's and y-bucket above f's: counted from a bucket grid of
  at most (buckets + 1)^2 cells, with prefix sums taken by windows over one
  grid row or column at a time;
* same x-bucket: counted inside that bucket by a Fenwick tree (applyInPandas);
* x-bucket below, same y-bucket: counted inside that y-bucket the same way.

Identical (x, y) points are merged with a weight first, so a value repeated by
many rows costs one point. Bucket sizes follow the quantiles, about n / buckets
distinct points each.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Ship this module's functions with the tasks, so executors run the per-bucket
# count without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def dominated_weights(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """For each point i, the total weight of points j with x_j < x_i and y_j > y_i."""
    n = len(x)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    order = np.lexsort((y, x))
    xs, ys, ws = x[order], y[order], w[order].astype(np.int64)
    ranks = np.searchsorted(np.unique(ys), ys) + 1
    size = int(ranks.max())
    tree = np.zeros(size + 1, dtype=np.int64)
    out = np.zeros(n, dtype=np.int64)
    total = 0
    i = 0
    while i < n:
        j = i
        while j < n and xs[j] == xs[i]:
            j += 1
        for t in range(i, j):
            p, below = int(ranks[t]), 0
            while p > 0:
                below += tree[p]
                p -= p & -p
            out[t] = total - below
        for t in range(i, j):
            p = int(ranks[t])
            while p <= size:
                tree[p] += ws[t]
                p += p & -p
            total += int(ws[t])
        i = j
    result = np.empty(n, dtype=np.int64)
    result[order] = out
    return result


def _count_within(points: DataFrame, group: str, x: str, y: str, out: str) -> DataFrame:
    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = dominated_weights(pdf[x].to_numpy(), pdf[y].to_numpy(), pdf["w"].to_numpy())
        return pdf[[group, "px", "py"]].assign(**{out: counts})

    schema = f"{group} int, px double, py double, {out} long"
    return points.groupBy(group).applyInPandas(per_group, schema)


def _splits(df: DataFrame, col: str, buckets: int) -> list[float]:
    """Bucket boundaries at approximate quantiles (at most `buckets` - 1 values)."""
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(col, probs, 10 * buckets).alias("q")).first()
    cuts = sorted(set(row["q"] or [])) if buckets > 1 else []
    return [-float("inf"), *cuts, float("inf")]


def _bucketize(df: DataFrame, col: str, splits: list[float], out: str) -> DataFrame:
    """Index of the value range holding `col`; equal values always share a bucket."""
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=col, outputCol=out).transform(df)


def dominance_counts(df: DataFrame, key: str, x: str, y: str, out: str = "dominated", buckets: int = 256) -> DataFrame:
    """(key, out): per row, how many rows have a smaller `x` and a larger `y`.

    `x` and `y` must be numeric and non-NULL (exact as doubles, e.g. epoch
    microseconds). The only values brought to the driver are the bucket
    boundaries, at most 2 * `buckets` numbers.
    """
    base = df.select(key, F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py"))
    points = base.groupBy("px", "py").agg(F.count(F.lit(1)).cast("long").alias("w"))
    x_splits, y_splits = _splits(points, "px", buckets), _splits(points, "py", buckets)
    points = _bucketize(_bucketize(points, "px", x_splits, "bx"), "py", y_splits, "by").select(
        "px", "py", "w", F.col("bx").cast("int").alias("bx"), F.col("by").cast("int").alias("by")
    )

    grid = points.groupBy("bx", "by").agg(F.sum("w").alias("cell"))
    above = Window.partitionBy("bx").orderBy(F.desc("by")).rowsBetween(Window.unboundedPreceding, -1)
    left = Window.partitionBy("by").orderBy("bx").rowsBetween(Window.unboundedPreceding, -1)
    nx, ny = len(x_splits) - 1, len(y_splits) - 1
    cells = (
        points.sparkSession.range(nx * ny)
        .select((F.col("id") / ny).cast("int").alias("bx"), (F.col("id") % ny).cast("int").alias("by"))
        .join(grid, ["bx", "by"], "left")
        .withColumn("cell", F.coalesce("cell", F.lit(0)))
        .withColumn("higher_y", F.coalesce(F.sum("cell").over(above), F.lit(0)))
        .withColumn("grid_count", F.coalesce(F.sum("higher_y").over(left), F.lit(0)))
        .select("bx", "by", "grid_count")
    )

    same_x = _count_within(points.withColumnRenamed("bx", "g"), "g", "px", "py", "same_x").withColumnRenamed("g", "bx")
    same_y = _count_within(
        points.withColumnRenamed("by", "g").withColumn("bxd", F.col("bx").cast("double")),
        "g",
        "bxd",
        "py",
        "same_y",
    ).withColumnRenamed("g", "by")

    counted = (
        points.join(F.broadcast(cells), ["bx", "by"])
        .join(same_x, ["bx", "px", "py"])
        .join(same_y, ["by", "px", "py"])
        .select("px", "py", (F.col("grid_count") + F.col("same_x") + F.col("same_y")).alias(out))
    )
    return base.join(counted, ["px", "py"]).select(key, out)
