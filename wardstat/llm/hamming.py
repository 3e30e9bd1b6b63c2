"""Exact nearest binary codes by multi-index hashing with growing radii.

A 64-bit code is cut into four segments, each with an index of its own. A code at
distance d from a query differs in at most d // 4 bits in some segment. So the
search probes the segments one after the other with radius 0, then 1, and so on:
once `a` segments are probed with radius r and the rest with r - 1, every code
within 4 r + a - 1 bits has been seen. A query is done when its k-th best
verified distance lies within that bound.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.common import read
from wardstat.llm.shards import Arrays, as_rows, build_index, search_index, sound_vector

SEGMENTS, WIDTH = 4, 16
ROWS_PER_SHARD = 65536
QUERIES_PER_BLOCK = 65536
PROBES_AT_ONCE = 1 << 20


def _segment(codes: np.ndarray, number: int) -> np.ndarray:
    return ((codes >> np.uint64(WIDTH * number)) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)


def build_segments(ids: np.ndarray, codes: np.ndarray, k: int) -> Arrays:
    """Rows ordered by each segment's value, with where each value starts.

    Of rows with equal codes, the k + 1 smallest ids are enough for any exact
    answer, as ties go to the smaller id and a query skips only itself.
    """
    order = np.lexsort((ids, codes))
    ids, codes = ids[order], codes[order]
    fresh = np.r_[True, codes[1:] != codes[:-1]]
    place = np.arange(len(codes)) - np.maximum.accumulate(np.where(fresh, np.arange(len(codes)), 0))
    ids, codes = ids[place <= k], codes[place <= k]
    index = {"ids": ids, "codes": codes}
    for s in range(SEGMENTS):
        values = _segment(codes, s)
        index[f"rows{s}"] = np.argsort(values, kind="stable")
        index[f"starts{s}"] = np.r_[0, np.cumsum(np.bincount(values, minlength=1 << WIDTH))]
    return index


def search_segments(index: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's k best (distance, id); unfilled places have infinite distance."""
    best = np.full((len(queries), k), np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    who = np.arange(len(queries))
    for radius in range(WIDTH + 1):
        masks = np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)], np.int64)
        for s in range(SEGMENTS):
            for at in range(0, len(who), step := max(1, PROBES_AT_ONCE // len(masks))):
                _probe(index, s, masks, query_ids, queries, who[at : at + step], best)
            who = who[best[0][who, -1] > SEGMENTS * radius + s]
            if not len(who):
                return best
    return best


def _probe(index: Arrays, s: int, masks: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, who: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> None:
    """Verify the rows whose segment `s` differs from the query's by one of `masks` and merge them into `best`."""
    k = best[0].shape[1]
    values = (_segment(queries[who], s)[:, None] ^ masks[None, :]).ravel()
    starts = index[f"starts{s}"][values]
    counts = index[f"starts{s}"][values + 1] - starts
    by_query = np.repeat(who, counts.reshape(len(who), -1).sum(axis=1))
    if not len(by_query):
        return
    slots = np.repeat(starts - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
    rows = index[f"rows{s}"][slots]
    distance = np.bitwise_count(index["codes"][rows] ^ queries[by_query]).astype(np.float64)
    ids = index["ids"][rows]
    good = (distance <= best[0][by_query, -1]) & (ids != query_ids[by_query])
    if not good.any():
        return
    by_query, distance, ids = by_query[good], distance[good], ids[good]
    touched = np.unique(by_query)
    by_query = np.r_[by_query, np.repeat(touched, k)]
    distance, ids = np.r_[distance, best[0][touched].ravel()], np.r_[ids, best[1][touched].ravel()]
    order = np.lexsort((ids, distance, by_query))
    by_query, distance, ids = by_query[order], distance[order], ids[order]
    # A row is seen once per segment that matches; only its first appearance counts.
    again = np.r_[False, (by_query[1:] == by_query[:-1]) & (ids[1:] == ids[:-1]) & np.isfinite(distance[1:])]
    by_query, distance, ids = by_query[~again], distance[~again], ids[~again]
    first = np.searchsorted(by_query, touched)
    take = first[:, None] + np.arange(k)
    best[0][touched], best[1][touched] = distance[take], ids[take]


def nearest_codes(codes: DataFrame, queries: DataFrame, *, k: int = 10, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """(query_id, rank, found_id, distance) for `codes` and `queries`, both (id, 64-bit code as a long).

    Exact: the k smallest Hamming distances, ties to the smaller id. Rows with a
    null id or code take no part; a query never finds rows of its own id. Fewer candidates give fewer rows, empty tables none.
    """

    def clean(rows: DataFrame) -> DataFrame:
        i, c = rows.columns[:2]
        return rows.select(F.col(i).cast("long").alias("id"), F.col(c).cast("long").alias("code")).dropna().distinct()

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["id"].to_numpy(), table["code"].to_numpy().view(np.uint64)

    def look(shard: Arrays, sent: pa.Table) -> pd.DataFrame:
        ids, points = arrays(sent)
        return as_rows(ids, search_segments(shard, ids, points, k))

    index = build_index(clean(codes), rows_per_shard, lambda table: build_segments(*arrays(table), k), "segment-indexes")
    return search_index(index, clean(queries), look, k, QUERIES_PER_BLOCK, "nearest-codes")


def sign_code(vector: Column) -> Column:
    """64 bits of a vector: bit i tells whether components i, i + 64, i + 128 .. add up to more than zero."""
    bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda bit: F.aggregate(
            F.filter(vector, lambda x, at: at % 64 == bit), F.lit(0.0), lambda total, x: total + x, lambda total: total > 0
        ),
    )
    return F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: F.shiftleft(code, 1).bitwiseOR(bit.cast("long")))


def embedding_codes_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings whose sign codes are nearest to those of every twentieth one, exactly."""
    vectors = read(spark, root, "embeddings").where(sound_vector(F.col("embedding")))
    codes = vectors.select("vec_id", sign_code(F.col("embedding")).alias("code"))
    found = nearest_codes(codes, codes.where(F.col("vec_id") % 20 == 0))
    return found.select("query_id", "rank", F.col("found_id").alias("vec_id"), F.col("distance").cast("int").alias("distance"))
