"""Parquet sinks and catalog registration for the cleaned and curated layers."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardstat.session import shared_dir
from wardstat.sources.storage import child_names, committed


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the Parquet table at `path` with `df`.

    Spark writes to a staging folder and commits the whole output at the end of
    the job, so a failed task or a lost executor is retried without leaving
    partial files behind.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def scratch(spark: SparkSession, name: str) -> str:
    """A new path in the folder that all executors share (`spark.checkpoint.dir`)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what came before, and Spark plans them with the table's true size.
    """
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_version(df: DataFrame, path: str) -> str:
    """Write `df` to a new folder under `path` and return that folder.

    Nothing written earlier is touched: until the table is registered over the new
    folder, and after a job that stopped midway, the previous version stays current.
    """
    target = f"{path.rstrip('/')}/{dt.datetime.now(dt.timezone.utc):v%Y%m%dT%H%M%S%fZ}"
    df.write.parquet(target)
    return target


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest folder under `path` whose write was finished; None if there is none."""
    return next((f for n in reversed(child_names(spark, path)) if committed(spark, f := f"{path.rstrip('/')}/{n}")), None)


def register_table(spark: SparkSession, database: str, name: str, path: str) -> str:
    """(Re)register an external Parquet table over `path`; returns its qualified name.

    The table is dropped and created again with the merged schema of all its
    files: columns that only some of them have appear. Dropping an external table
    never touches its files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    qualified = f"{database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {quote(qualified)}")
    schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    spark.catalog.createTable(qualified, path=path, source="parquet", schema=schema)
    return qualified


def register_view(spark: SparkSession, database: str, name: str, query: str) -> str:
    """(Re)register a view of `query`; returns its qualified name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    qualified = f"{database}.{name}"
    spark.sql(f"CREATE OR REPLACE VIEW {quote(qualified)} AS {query}")
    return qualified


def publish_table(spark: SparkSession, df: DataFrame, root: str, database: str, name: str) -> int:
    """Write a new version of `df` under `<root>/<name>`, register it, and return its row count read back."""
    path = write_version(df, f"{root.rstrip('/')}/{name}")
    qualified = register_table(spark, database, name, path)
    return spark.table(qualified).count()
