"""Distinct patients over any set of departments and months, from stored sketches.

Distinct counts can't be added up, but sketches of them can be merged. One is kept
per department and month, of a fixed size however many patients it stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.dates import first_instant, utc_date
from wardstat.functions.text import standardize_text
from wardstat.sources.sinks import register_table, write_version

#: Estimates are off by 0.8% (standard error) with 2**14 registers.
REGISTER_BITS = 14


def patient_summaries(latest: DataFrame) -> DataFrame:
    """(medical_specialty, month_start, total_visits, patients): a sketch of the patients per department and UTC month of ingestion."""
    month = first_instant(F.trunc(utc_date("ingested_at"), "month").cast("date"))
    rows = latest.select(standardize_text("medical_specialty").alias("medical_specialty"), month.alias("month_start"), "patient_nbr")
    return rows.groupBy("medical_specialty", "month_start").agg(F.count(F.lit(1)).alias("total_visits"), F.hll_sketch_agg("patient_nbr", REGISTER_BITS).alias("patients"))


def store_patient_summaries(spark: SparkSession, latest: DataFrame, output_root: str, database: str = "patients", name: str = "patient_summaries") -> DataFrame:
    """Write the summaries as a registered table and return it."""
    return spark.table(register_table(spark, database, name, write_version(patient_summaries(latest), f"{output_root.rstrip('/')}/{name}")))


def distinct_patients(summaries: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Visits and estimated distinct patients of the summaries given, in total or per `by`. Filter them first to ask about some departments or months."""
    merged = summaries.groupBy(*by).agg(F.coalesce(F.sum("total_visits"), F.lit(0)).alias("total_visits"), F.hll_union_agg("patients").alias("patients"))
    return merged.select(*by, "total_visits", F.hll_sketch_estimate("patients").cast("double").alias("distinct_patients_estimate"))


def distinct_patients_any_group(summaries: DataFrame) -> DataFrame:
    """Visits and distinct patients per department and month, per department, per month and in total; NULL stands for all."""
    merged = summaries.cube("medical_specialty", "month_start").agg(F.sum("total_visits").alias("total_visits"), F.hll_union_agg("patients").alias("patients"))
    return merged.select("medical_specialty", "month_start", "total_visits", F.hll_sketch_estimate("patients").cast("double").alias("distinct_patients_estimate"))
