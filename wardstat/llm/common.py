"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.sources.sinks import scratch, stage

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


@contextmanager
def passing_stage(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """`df` staged for steps whose results are written before the block ends; then the folder made here is removed."""
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        context = df.sparkSession.sparkContext
        own = context._jvm.org.apache.hadoop.fs.Path(path)
        own.getFileSystem(context._jsc.hadoopConfiguration()).delete(own, True)


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """`rows` with `place`, each row's place from 0 within its group in ascending `order`, and `group_size`.

    Rows are sorted as a whole, so one group may spread over many tasks; only the
    counts per group and task are added up in a window. Nulls come first, rows that
    are alike in all of it in the order in which they are stored.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    in_order = rows.withColumn("stored_row", F.monotonically_increasing_id()).orderBy(*keys, "stored_row").drop("stored_row")
    written = stage(in_order.withColumn("sorted_row", F.monotonically_increasing_id()).withColumn("sorted_task", F.shiftright("sorted_row", 33)), name)
    parts = written.groupBy(F.col(group).alias("of_group"), F.col("sorted_task").alias("of_part")).agg(F.count(F.lit(1)).alias("n"), F.min("sorted_row").alias("first"))
    whole = Window.partitionBy("of_group")
    before = F.coalesce(F.sum("n").over(whole.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("of_group", "of_part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("group_size"))
    placed = written.join(parts, F.col(group).eqNullSafe(F.col("of_group")) & (F.col("sorted_task") == F.col("of_part")))
    return placed.withColumn("place", F.col("sorted_row") + F.col("shift")).drop("sorted_row", "sorted_task", "of_group", "of_part", "shift")


def hashed_fraction(row_id: Column, text: Column, seed: int) -> Column:
    """A number in (0, 1) that depends only on the row and the seed: of its id, or of its text where the id is null."""
    bits = F.shiftrightunsigned(F.xxhash64(row_id, F.when(row_id.isNull(), text), F.lit(seed)), 11)
    return (bits.cast("double") + 0.5) / F.lit(float(2**53))


def in_small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that keep a task's memory low when each row is a long text."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
