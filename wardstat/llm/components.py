"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.common import stage

#: A task shortens the chains among this many links at once.
BLOCK = 1 << 18


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as `a` and `b` do: each node with the smallest one it can reach here."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while (root[one] != root[other]).any():
        np.minimum.at(root, np.maximum(root[one], root[other]), np.minimum(root[one], root[other]))
        while (root != root[root]).any():
            root = root[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _shortened(edges: DataFrame) -> DataFrame:
    """`edges` (a, b) with the chains within each block of links replaced by stars; never more links than before."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= BLOCK:
                yield star_batch(held)
                held, n = [], 0
        if n:
            yield star_batch(held)

    def star_batch(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = stars(*(np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in range(2)))
        return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return edges.coalesce(edges.count() // BLOCK + 1).mapInArrow(shorten, "a long, b long")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(edges: DataFrame) -> tuple:
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root): every node of `edges` (a, b) with the smallest node it can reach.

    Alternates two rewritings that keep what is connected and shrink towards
    stars: link each node's larger neighbours to its smallest one, then its
    smaller neighbours. Both aggregate to one minimum per node before joining, so
    a hub costs no more than its own links, and the number of links never grows.
    Each step is written out; it ends when a step changes nothing, after a number
    of steps that grows with the logarithm of the longest chain. Chains are shortened
    within blocks of links first, which saves most steps where links are few.
    """
    edges = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    edges = stage(_shortened(edges), "links")
    seen = _state(edges)
    while True:
        near = _both_ways(edges)
        low = near.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.col("n")).alias("low"))
        larger = near.where("b > a").join(low, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = stage(larger, "links")
        low = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
        smaller = larger.join(low, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = stage(smaller.union(low.select(F.col("n").alias("a"), F.col("low").alias("b"))).distinct(), "links")
        state = _state(edges)
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
