"""Batch jobs that write and register tables: the cleaned layer and the curated KPIs.

Every job takes its input DataFrames, an output folder and its thresholds as
arguments, writes Parquet to a new folder, registers each table in the catalog
over it in place of the previous version, and returns one row per written table with the
row count read back. Each job reads its facts once: the shared input is reduced
to a small grain table that is cached for the several outputs built from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.functions.text import parse_decimal, parse_integer
from wardstat.operators.lookup import code_dimension, label_codes
from wardstat.plans import audits, encounters, kpis
from wardstat.sources.csv import read_csv
from wardstat.sources.sinks import publish_table, register_table, write_table, write_version
from wardstat.sources.storage import child_names, committed
from wardstat.sources.tables import RAW_SCHEMA

CLEANED_TABLE = "encounter_cleaned"
OPERATIONAL_TABLES = ("avg_length_of_stay_by_department", "patient_volume_by_admission_type")
READMISSION_TABLES = ("readmission_by_department", "readmission_risk_profile", "readmission_by_age")
CURATED_TABLES = OPERATIONAL_TABLES + READMISSION_TABLES

# CSV extracts hold the source fields; their folder names the file they belong to.
EXTRACT_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "ingested_at"])

RESULT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


@dataclass(frozen=True)
class Thresholds:
    """Size thresholds of the curated KPI tables."""

    rare_admission_type_below: int = kpis.RARE_ADMISSION_TYPE_BELOW
    min_department_visits: int = kpis.MIN_DEPARTMENT_VISITS
    min_cohort_size: int = kpis.MIN_COHORT_SIZE


def written(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """The job's report: (table_name, row_count) per written table."""
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def operational_grain(std: DataFrame) -> DataFrame:
    """Standardized encounters counted per (department, stay, admission code)."""
    return std.groupBy("medical_specialty", "time_in_hospital", "admission_type_id").agg(
        F.count(F.lit(1)).alias("weight")
    )


def readmission_grain(weighted: DataFrame) -> DataFrame:
    """Enriched encounters counted per (department, age, insulin, stay, outcome)."""
    return weighted.groupBy(
        "medical_specialty", "age", "insulin", "time_in_hospital", "readmitted"
    ).agg(F.sum("weight").cast("bigint").alias("weight"))


def operational_tables(grain: DataFrame, lookup: DataFrame, thresholds: Thresholds, within: Sequence[str] = ()) -> dict[str, DataFrame]:
    return {
        "avg_length_of_stay_by_department": kpis.avg_length_of_stay_by_department(grain, weight="weight", within=within),
        "patient_volume_by_admission_type": kpis.patient_volume_by_admission_type(
            grain, lookup, thresholds.rare_admission_type_below, weight="weight", within=within
        ),
    }


def readmission_tables(by_department: DataFrame, by_cohort: DataFrame, thresholds: Thresholds, within: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The three readmission tables from a grain with departments and one with cohorts; these may be the same."""
    return {
        "readmission_by_department": kpis.readmission_by_department(by_department, thresholds.min_department_visits, within=within),
        "readmission_risk_profile": kpis.readmission_risk_profile(by_cohort, thresholds.min_cohort_size, within=within),
        "readmission_by_age": kpis.readmission_by_age(by_cohort, within=within),
    }


def operational_kpi_job(
    spark: SparkSession,
    clean: DataFrame,
    lookup: DataFrame,
    output_root: str,
    database: str = "curated",
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Job 1: length-of-stay and admission-volume tables from the cleaned layer."""
    std = encounters.standardize_encounters(clean)
    grain = operational_grain(std).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = operational_tables(grain, lookup, thresholds)
        counts = [(n, publish_table(spark, df, output_root, database, n)) for n, df in tables.items()]
    finally:
        grain.unpersist()
    return written(spark, counts)


def readmission_kpi_job(
    spark: SparkSession,
    clean: DataFrame,
    raw: DataFrame,
    output_root: str,
    database: str = "curated",
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Job 2: recover age and insulin from raw, then the three readmission tables.

    The score bounds are computed from the same department rows that are written.
    """
    weighted = encounters.enriched_weights(encounters.standardize_encounters(clean), raw)
    grain = readmission_grain(weighted).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = readmission_tables(grain, grain, thresholds)
        counts = [(n, publish_table(spark, df, output_root, database, n)) for n, df in tables.items()]
    finally:
        grain.unpersist()
    return written(spark, counts)


def build_cleaned_layer(
    spark: SparkSession, raw: DataFrame, output_root: str, database: str = "cleaned", name: str = CLEANED_TABLE
) -> str:
    """Write the cleaned layer from raw lines and register it; returns the table name.

    The raw layer is only read. The written files become the input of later
    jobs, which also cuts the lineage back to the raw text parsing.
    """
    return register_table(spark, database, name, write_version(encounters.build_cleaned(raw), f"{output_root.rstrip('/')}/{name}"))


def landed_csv_to_cleaned_layer(
    spark: SparkSession, extracts: str, output_root: str, database: str = "landed_csv", name: str = CLEANED_TABLE
) -> DataFrame:
    """Build the cleaned layer from landed CSV extracts, `<extracts>/file_id=<n>/` each; returns the table.

    Columns are those of the cleaned layer and `file_id`. Header lines have no
    integer encounter id, so they are left out wherever they stand.
    """
    raw = encounters.valid_raw_lines(read_csv(spark, extracts, EXTRACT_SCHEMA))
    path = write_version(raw.select(*encounters.cleaned_columns(raw), "file_id"), f"{output_root.rstrip('/')}/{name}")
    return spark.table(register_table(spark, database, name, path))


def raw_to_curated_refresh(
    spark: SparkSession,
    raw: DataFrame,
    lookup: DataFrame,
    output_root: str,
    database: str = "refreshed",
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Raw lines to a new cleaned layer, then all five curated tables, all registered."""
    cleaned_name = build_cleaned_layer(spark, raw, output_root, database)
    cleaned = spark.table(cleaned_name)
    counts = [(CLEANED_TABLE, cleaned.count())]
    counts += [tuple(r) for r in operational_kpi_job(spark, cleaned, lookup, output_root, database, thresholds).collect()]
    counts += [tuple(r) for r in readmission_kpi_job(spark, cleaned, raw, output_root, database, thresholds).collect()]
    return written(spark, counts)


# Catalog registration


def register_layer_tables(spark: SparkSession, paths: dict[str, str], database: str = "layer") -> DataFrame:
    """Register each table from its files and report its discovered columns and types."""
    rows = []
    for name, path in paths.items():
        qualified = register_table(spark, database, name, path)
        for pos, field in enumerate(spark.table(qualified).schema.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString()))
    schema = "table_name string, column_name string, position int, data_type string"
    return spark.createDataFrame(rows, schema)


def write_history(spark: SparkSession, history: DataFrame, output_root: str, database: str) -> DataFrame:
    """Write all encounter versions as table `encounter_history`; returns the table."""
    path = write_version(history, f"{output_root.rstrip('/')}/encounter_history")
    return spark.table(register_table(spark, database, "encounter_history", path))


def write_quarantine(spark: SparkSession, bad_lines: DataFrame, output_root: str, database: str) -> DataFrame:
    """Write the failing raw lines with their reasons as table `bad_raw_lines`; returns the table. The raw layer isn't touched."""
    path = write_version(bad_lines, f"{output_root.rstrip('/')}/bad_raw_lines")
    return spark.table(register_table(spark, database, "bad_raw_lines", path))


# Versioned curated snapshots


def _version_label(now: dt.datetime) -> str:
    return now.strftime("v%Y%m%dT%H%M%S%fZ")


def next_version(spark: SparkSession, output_root: str) -> str:
    """A label later than every committed version under `output_root`."""
    label = _version_label(dt.datetime.now(dt.timezone.utc))
    existing = [v for v in child_names(spark, f"{output_root.rstrip('/')}/_versions") if v.startswith("v")]
    if existing and max(existing) >= label:
        latest = dt.datetime.strptime(max(existing), "v%Y%m%dT%H%M%S%fZ")
        label = _version_label(latest + dt.timedelta(microseconds=1))
    return label


def versioned_curated_snapshot(
    spark: SparkSession,
    clean: DataFrame,
    raw: DataFrame,
    lookup: DataFrame,
    output_root: str,
    database: str = "curated_versions",
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Write the five curated tables under a new version folder and point the catalog at it.

    Earlier versions stay readable (`read_version`) and can be made current again
    (`restore_version`). A version counts once its entry under `_versions` is
    committed; a run that stops before that leaves the previous version current.
    """
    root = output_root.rstrip("/")
    version = next_version(spark, root)
    std = encounters.standardize_encounters(clean)
    op_grain = operational_grain(std).persist(StorageLevel.MEMORY_AND_DISK)
    rd_grain = readmission_grain(encounters.enriched_weights(std, raw)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = operational_tables(op_grain, lookup, thresholds) | readmission_tables(rd_grain, rd_grain, thresholds)
        counts = []
        for name, df in tables.items():
            path = f"{root}/{name}/version={version}"
            write_table(df, path)
            counts.append((name, spark.read.parquet(path).count()))
    finally:
        op_grain.unpersist()
        rd_grain.unpersist()
    report = spark.createDataFrame(
        [(n, version, c) for n, c in counts], "table_name string, version string, row_count bigint"
    )
    write_table(report, f"{root}/_versions/{version}")
    restore_version(spark, root, version, database)
    return report


def committed_versions(spark: SparkSession, output_root: str) -> list[str]:
    root = output_root.rstrip("/")
    return [v for v in child_names(spark, f"{root}/_versions") if committed(spark, f"{root}/_versions/{v}")]


def read_version(spark: SparkSession, output_root: str, table: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{output_root.rstrip('/')}/{table}/version={version}")


def restore_version(spark: SparkSession, output_root: str, version: str, database: str = "curated_versions") -> None:
    """Point the registered curated tables at `version`."""
    root = output_root.rstrip("/")
    for name in CURATED_TABLES:
        register_table(spark, database, name, f"{root}/{name}/version={version}")


# Quality gate

DEFAULT_CHECK_THRESHOLDS = {
    "missing_specialty_share": 0.6,
    "unparsed_stay_share": 0.01,
    "unmatched_admission_share": 0.05,
    "unmatched_recovery_share": 0.1,
    "repeated_key_rows": 0.0,
}


def quality_checks(
    clean: DataFrame, raw: DataFrame, lookup: DataFrame, thresholds: dict[str, float] | None = None
) -> DataFrame:
    """One row per check: observed value, configured maximum and whether it passed.

    Rows are counted per encounter id, which shows repeated ids and, joined to the
    ids of the raw lines, rows without one. Each table is read once.
    """
    limits = {**DEFAULT_CHECK_THRESHOLDS, **(thresholds or {})}
    specialty = F.col("medical_specialty")
    rows = clean.select(
        "encounter_id",
        (specialty.isNull() | (specialty == audits.MISSING_MARKER)).alias("missing"),
        parse_decimal("time_in_hospital").isNull().alias("unparsed"),
        parse_integer("admission_type_id").alias("admission_type_id"),
    )
    labelled = label_codes(rows, "admission_type_id", code_dimension(lookup, "admission_type", "admission_type"), "admission_type")
    per_id = labelled.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("missing").alias("missing"),
        F.count_if("unparsed").alias("unparsed"),
        F.count_if(F.col("admission_type").isNull()).alias("unlabelled"),
    )
    matched = per_id.join(audits.raw_lines_per_encounter(raw).hint(encounters.FACT_JOIN), "encounter_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    one = matched.agg(
        total("n").alias("rows"),
        total("missing").alias("missing_specialty"),
        total("unparsed").alias("unparsed_stay"),
        total("unlabelled").alias("unmatched_rows"),
        total(F.when(F.col("lines").isNull(), F.col("n"))).alias("unrecovered"),
        F.count("encounter_id").alias("distinct_keys"),
    )
    rows = F.col("rows")
    observed = {
        "missing_specialty_share": F.try_divide(F.col("missing_specialty"), rows),
        "unparsed_stay_share": F.try_divide(F.col("unparsed_stay"), rows),
        "unmatched_admission_share": F.try_divide(F.col("unmatched_rows"), rows),
        "unmatched_recovery_share": F.try_divide(F.col("unrecovered"), rows),
        "repeated_key_rows": (rows - F.col("distinct_keys")).cast("double"),
    }
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            value.cast("double").alias("observed"),
            F.lit(float(limits[name])).alias("threshold"),
            (value <= F.lit(float(limits[name]))).alias("passed"),
        )
        for name, value in observed.items()
    ]
    return one.select(F.explode(F.array(*checks)).alias("c")).select("c.*")


def gated_publication(
    spark: SparkSession,
    clean: DataFrame,
    raw: DataFrame,
    lookup: DataFrame,
    output_root: str,
    database: str = "curated",
    thresholds: dict[str, float] | None = None,
    kpi_thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Run the quality checks, keep their results, and publish the curated tables only if all pass.

    Check results are appended under `<output_root>/_quality_checks/run=<time>`.
    Returns the check rows with the run label.
    """
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    checks = quality_checks(clean, raw, lookup, thresholds).withColumn("run", F.lit(run))
    path = f"{output_root.rstrip('/')}/_quality_checks/run={run}"
    write_table(checks.drop("run"), path)
    results = spark.read.parquet(path)
    if results.where(~F.col("passed") | F.col("passed").isNull()).isEmpty():
        operational_kpi_job(spark, clean, lookup, output_root, database, kpi_thresholds)
        readmission_kpi_job(spark, clean, raw, output_root, database, kpi_thresholds)
    return results.withColumn("run", F.lit(run))
