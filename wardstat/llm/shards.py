"""Search indexes kept as a table: one row per shard, holding the shard's arrays."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.llm.common import stage

Arrays = dict[str, np.ndarray]


def pack(arrays: Arrays) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def unpack(blob: bytes) -> Arrays:
    with np.load(io.BytesIO(blob), allow_pickle=False) as found:
        return {k: found[k] for k in found.files}


def sound_vector(vector: Column) -> Column:
    """True for vectors that can be compared: not null, not all zero, every component present and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(rows: DataFrame, rows_per_shard: int, build: Callable[[pa.Table], Arrays], name: str) -> DataFrame:
    """Deal `rows` (first column: the id) into shards of about `rows_per_shard` and store what `build` makes of each.

    Rows are dealt out evenly, so a shard's size is bounded however ids or values
    repeat, and one task holds one shard.
    """
    shards = max(1, ceil(rows.count() / rows_per_shard))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        if got:
            yield pa.RecordBatch.from_pydict({"shard": pa.array([pack(build(pa.Table.from_batches(got)))], pa.binary())})

    return stage(rows.repartition(shards).mapInArrow(make, "shard binary"), name)


def search_index(
    index: DataFrame, queries: DataFrame, look: Callable[[Arrays, pa.Table], pd.DataFrame], k: int, rows_per_block: int, name: str
) -> DataFrame:
    """(query_id, rank, found_id, distance): the k nearest over all shards, ties to the smaller id.

    Queries go out in blocks of about `rows_per_block`, each small enough to send to every
    task, so neither the driver nor a task holds the whole query set.
    """
    spark = index.sparkSession
    blocks = max(1, ceil(queries.count() / rows_per_block))
    schema = "query_id long, found_id long, distance double"
    block_of = F.pmod(F.xxhash64(queries.columns[0], F.lit(blocks)), F.lit(blocks))
    parts = []
    for block in range(blocks):
        sent = spark.sparkContext.broadcast(queries.where(block_of == block).toArrow())

        def find(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for blob in batch["shard"]:
                    yield look(unpack(blob), sent.value)

        found = index.mapInPandas(find, schema)
        parts.append(stage(_nearest(found, k), name))
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def _nearest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("distance", "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "found_id", "distance")


def keep_nearest(best: tuple[np.ndarray, np.ndarray], distance: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge candidates into each query's k best (distance, id), nearest first, ties to the smaller id."""
    k = best[0].shape[1]
    distance = np.concatenate([best[0], distance], axis=1)
    ids = np.concatenate([best[1], np.broadcast_to(ids, (len(distance), ids.shape[-1]))], axis=1)
    order = np.lexsort((ids, distance), axis=1)[:, :k]
    return np.take_along_axis(distance, order, 1), np.take_along_axis(ids, order, 1)


def as_rows(query_ids: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> pd.DataFrame:
    rows = pd.DataFrame({"query_id": np.repeat(query_ids, best[0].shape[1]), "found_id": best[1].ravel(), "distance": best[0].ravel().astype("float64")})
    return rows[np.isfinite(rows["distance"])]
