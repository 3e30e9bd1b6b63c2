"""Curated counts that follow each landed file, from that file's changes alone.

Kept under one folder, a subfolder per run n:

    encounters/run=<n>   the current line of each encounter that the run changed
    changes/run=<n>      counts after each file, for the groups that it changed
    counts/run=<n>       the counts of all groups after the run
    applied/run=<n>      the files that the run applied (the commit)

A line that replaces an encounter's earlier one takes back what that contributed. A run
that stops before its commit is ignored, and the next one applies its files anew
in folders of its own. Several new files are applied in one pass over their lines;
the counts in between are the same as if each had come alone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.functions.measures import any_readmission, readmitted_within_30_days
from wardstat.functions.text import fill_missing, parse_integer, standardize_text, trim_spaces
from wardstat.operators.lookup import code_dimension, label_codes
from wardstat.plans.encounters import CLEAN_COLUMNS, cleaned_columns, valid_raw_lines
from wardstat.sources.storage import child_names, committed

#: Lines of an encounter are compared by these, in this order; the latest one counts.
VERSION = ("ingested_at", "file_id", *(c for c in CLEAN_COLUMNS if c != "encounter_id"), "age", "clean_insulin")
MEASURES = ("total_visits", "readmit_30_day_count", "any_readmit_count")
GROUP = ("grouping", "group_value", "insulin")


def _runs(spark: SparkSession, root: str) -> list[int]:
    names = [n for n in child_names(spark, f"{root}/applied") if committed(spark, f"{root}/applied/{n}")]
    return sorted(int(n.split("=", 1)[1]) for n in names)


def _read(spark: SparkSession, root: str, table: str, runs: list[int]) -> DataFrame:
    return spark.read.parquet(*[f"{root}/{table}/run={n}" for n in runs])


def _replacements(lines: DataFrame, current: DataFrame | None) -> DataFrame:
    """(encounter_id, nth, now, before): where a file's lines replace what counted for an encounter; `nth` numbers the files from 1."""
    newest = lines.groupBy("encounter_id", "nth").agg(F.max(F.struct(*VERSION)).alias("line"))
    if current is not None:
        known = current.join(newest.select("encounter_id").distinct(), "encounter_id", "left_semi")
        newest = newest.unionByName(known.groupBy("encounter_id").agg(F.max("line").alias("line")).withColumn("nth", F.lit(0)))
    in_order = Window.partitionBy("encounter_id").orderBy("nth")
    upto = newest.select(
        "encounter_id",
        "nth",
        F.max("line").over(in_order).alias("now"),
        F.max("line").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    return upto.where((F.col("nth") > 0) & ~F.col("now").eqNullSafe(F.col("before")))


def _count_changes(replaced: DataFrame, lookup: DataFrame) -> DataFrame:
    """(nth, grouping, group_value, insulin, measures): how much each file adds to a group's counts."""
    sides = F.explode(F.array(F.struct(F.col("now").alias("line"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("line"), F.lit(-1).alias("sign"))))
    lines = replaced.select("nth", sides.alias("s")).where("s.line is not null").select("nth", "s.sign", "s.line.*")
    cells = lines.groupBy(
        "nth",
        standardize_text("medical_specialty").alias("department"),
        parse_integer("admission_type_id").alias("code"),
        "age",
        "clean_insulin",
    ).agg(
        F.sum("sign").alias("total_visits"),
        F.coalesce(F.sum(F.when(readmitted_within_30_days(), F.col("sign"))), F.lit(0)).alias("readmit_30_day_count"),
        F.coalesce(F.sum(F.when(any_readmission(), F.col("sign"))), F.lit(0)).alias("any_readmit_count"),
    )
    labelled = label_codes(cells, "code", code_dimension(lookup, "admission_type", "admission_type"), "admission_type")

    def group(name: str, value: str, insulin: F.Column = F.lit(None).cast("string")) -> F.Column:
        return F.struct(F.lit(name).alias("grouping"), F.col(value).alias("group_value"), insulin.alias("insulin"))

    groups = F.array(group("department", "department"), group("admission_type", "admission_type"), group("cohort", "age", F.col("clean_insulin")))
    summed = labelled.select("nth", *MEASURES, F.explode(groups).alias("g")).groupBy("nth", "g").agg(*(F.sum(m).alias(m) for m in MEASURES))
    return summed.where(" or ".join(f"{m} <> 0" for m in MEASURES)).select("nth", "g.*", *MEASURES)


def apply_landed_files(spark: SparkSession, raw: DataFrame, lookup: DataFrame, root: str) -> DataFrame:
    """Apply the files in `raw` that haven't been; returns the counts after each file applied so far, for the groups that it changed.

    Files count in the order of their earliest line. A file is applied once: lines
    that it gains later aren't seen.
    """
    root = root.rstrip("/")
    done = _runs(spark, root)
    files = raw.groupBy("file_id").agg(F.min("ingested_at").alias("landed"))
    if done:
        files = files.join(_read(spark, root, "applied", done), "file_id", "left_anti")
    files = files.select("file_id", F.row_number().over(Window.orderBy("landed", "file_id")).alias("nth")).persist()  # one row per file
    try:
        if not files.isEmpty():
            used = [n for t in ("encounters", "changes", "counts", "applied") for n in child_names(spark, f"{root}/{t}")]
            run = 1 + max((int(n.split("=", 1)[1]) for n in used), default=0)
            _apply(spark, raw, lookup, files, root, done, run)
            done = [*done, run]
    finally:
        files.unpersist()
    if not done:
        return spark.createDataFrame([], "file_id bigint, grouping string, group_value string, insulin string, total_visits bigint, readmit_30_day_count bigint, any_readmit_count bigint")
    return _read(spark, root, "changes", done).select("file_id", *GROUP, *MEASURES)


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts of every group after the last run; groups that were emptied have 0."""
    return _read(spark, root.rstrip("/"), "counts", _runs(spark, root.rstrip("/"))[-1:])


def _apply(spark: SparkSession, raw: DataFrame, lookup: DataFrame, files: DataFrame, root: str, done: list[int], run: int) -> None:
    lines = valid_raw_lines(raw).select(*cleaned_columns(raw), "file_id", "ingested_at", trim_spaces("age").alias("age"), fill_missing("insulin").alias("clean_insulin"))
    replaced = _replacements(lines.join(files, "file_id"), _read(spark, root, "encounters", done) if done else None)
    replaced = replaced.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replaced.groupBy("encounter_id").agg(F.max("now").alias("line")).write.parquet(f"{root}/encounters/run={run}")
        changes = _count_changes(replaced, lookup)
        if done:
            changes = changes.unionByName(_read(spark, root, "counts", done[-1:]).withColumn("nth", F.lit(0)))
        in_order = Window.partitionBy(*GROUP).orderBy("nth")
        after = changes.select("nth", *GROUP, *(F.sum(m).over(in_order).alias(m) for m in MEASURES)).persist(StorageLevel.MEMORY_AND_DISK)
        after.join(files, "nth").write.parquet(f"{root}/changes/run={run}")
        last = after.groupBy(*GROUP).agg(F.max_by(F.struct(*MEASURES), "nth").alias("last"))
        last.select(*GROUP, "last.*").write.parquet(f"{root}/counts/run={run}")
        after.unpersist()
    finally:
        replaced.unpersist()
    files.select("file_id").write.parquet(f"{root}/applied/run={run}")
