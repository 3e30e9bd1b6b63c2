"""Nearest neighbours with one vantage-point tree per shard.

A node picks a vantage point and splits its vectors into the half near it and the
half far from it, keeping the range of distances in each half. By the triangle
inequality, a query at distance q from the vantage point is at least `gap` away
from everything in a half, gap being how far q lies outside its range. A half is
skipped if `factor * gap` exceeds the k-th best distance so far. Factor 1 skips
only what can't contain a neighbour and is exact; larger factors skip more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.common import read
from wardstat.llm.shards import Arrays, as_rows, build_index, keep_nearest, search_index, sound_vector

ROWS_PER_SHARD = 16384
QUERIES_PER_BLOCK = 8192
LEAF_ROWS = 64
FACTOR = 1.15


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of `a` to all of `b`, from their differences."""
    out = np.empty((len(a), len(b)))
    for at in range(0, len(a), step := max(1, 2_000_000 // max(1, b.size))):
        out[at : at + step] = np.sqrt(np.square(a[at : at + step, None, :] - b[None, :, :]).sum(axis=2))
    return out


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Arrays:
    """Nodes as arrays: vantage row, each half's distance range and child; leaves name a range of `order`."""
    order = np.arange(len(ids))
    vantage, ranges, children = [], [], []
    pending = [(0, len(ids), -1, 0)]
    while pending:
        start, end, parent, side = pending.pop()
        if parent >= 0:
            children[parent][side] = len(vantage)
        if end - start <= leaf_rows:
            vantage.append(-1)
            ranges.append([0.0] * 4)
            children.append([start, end])
            continue
        rows = order[start:end]
        point = rows[np.argmax(np.square(vectors[rows] - vectors[rows].mean(axis=0)).sum(axis=1))]
        away = _distances(vectors[point][None], vectors[rows])[0]
        by_distance = np.argsort(away, kind="stable")
        order[start:end], away = rows[by_distance], away[by_distance]
        half = len(rows) // 2
        vantage.append(point)
        ranges.append([away[0], away[half - 1], away[half], away[-1]])
        children.append([0, 0])
        pending += [(start, start + half, len(vantage) - 1, 0), (start + half, end, len(vantage) - 1, 1)]
    return {"ids": ids, "vectors": vectors, "order": order, "vantage": np.array(vantage), "ranges": np.array(ranges), "children": np.array(children)}


def search_tree(tree: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Each query's k best (distance, id) in this tree; unfilled places have infinite distance. A query never finds its own id."""
    ids, vectors, order = tree["ids"], tree["vectors"], tree["order"]
    best = np.full((len(queries), k), np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(node: int, who: np.ndarray) -> None:
        if not len(who):
            return
        left, right = tree["children"][node]
        if tree["vantage"][node] < 0:
            rows = order[left:right]
            away = _distances(queries[who], vectors[rows])
            away[query_ids[who][:, None] == ids[rows][None, :]] = np.inf
            best[0][who], best[1][who] = keep_nearest((best[0][who], best[1][who]), away, ids[rows])
            return
        to_point = _distances(queries[who], vectors[tree["vantage"][node]][None])[:, 0]
        near_low, near_high, far_low, far_high = tree["ranges"][node]
        gaps = [np.maximum(0, np.maximum(low - to_point, to_point - high)) for low, high in ((near_low, near_high), (far_low, far_high))]
        near_first = np.abs(to_point - (near_low + near_high) / 2) <= np.abs(to_point - (far_low + far_high) / 2)
        for child, gap, turn in ((left, gaps[0], near_first), (right, gaps[1], ~near_first), (left, gaps[0], ~near_first), (right, gaps[1], near_first)):
            within = factor * gap <= best[0][who, -1] * (1 + 1e-12)
            visit(child, who[turn & within])

    visit(0, np.arange(len(queries)))
    return best


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, *, k: int = 10, factor: float = FACTOR, rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """(query_id, rank, found_id, distance) for `vectors` and `queries`, both (id, vector).

    Null, zero and non-finite vectors, or ones with a null component, take no part;
    nor do rows with a null id. Vectors are compared with those of equal length.
    A query never finds rows of its own id. Repeated rows count once. Fewer than
    k candidates give fewer rows, empty tables none.
    """

    def clean(rows: DataFrame) -> DataFrame:
        i, v = rows.columns[:2]
        return rows.select(F.col(i).cast("long").alias("id"), F.col(v).alias("vector")).where(F.col("id").isNotNull() & sound_vector(F.col("vector"))).distinct()

    def by_width(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        widths = np.array([len(v) for v in table["vector"]], dtype=np.int64)
        groups = {}
        for width in np.unique(widths):
            part = table.filter(pa.array(widths == width))
            groups[int(width)] = part["id"].to_numpy(), _matrix(part["vector"], int(width))
        return groups

    def build(table: pa.Table) -> Arrays:
        return {f"{width}/{name}": a for width, rows in by_width(table).items() for name, a in build_tree(*rows).items()}

    def look(shard: Arrays, sent: pa.Table) -> pd.DataFrame:
        found = []
        for width, (query_ids, points) in by_width(sent).items():
            tree = {k.partition("/")[2]: a for k, a in shard.items() if k.partition("/")[0] == str(width)}
            if tree:
                found.append(as_rows(query_ids, search_tree(tree, query_ids, points, k, factor)))
        return pd.concat(found) if found else as_rows(np.empty(0, np.int64), (np.empty((0, k)), np.empty((0, k), np.int64)))

    index = build_index(clean(vectors), rows_per_shard, build, "vantage-trees")
    return search_index(index, clean(queries), look, k, QUERIES_PER_BLOCK, "neighbours")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by Euclidean distance."""
    vectors = read(spark, root, "embeddings").select("vec_id", "embedding")
    found = nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
    return found.select("query_id", "rank", F.col("found_id").alias("vec_id"), F.col("distance").alias("score"))
