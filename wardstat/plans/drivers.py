"""What goes with readmission: departments against their patient mix, and raw columns ranked by association."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.measures import readmitted_within_30_days, weighted_count
from wardstat.functions.text import trim_spaces
from wardstat.plans.encounters import CLEAN_COLUMNS, valid_raw_lines
from wardstat.plans.kpis import MIN_DEPARTMENT_VISITS, UNKNOWN_DEPARTMENT
from wardstat.sources.tables import RAW_TEXT_COLUMNS

# Columns that identify a line or hold the outcome itself.
NOT_DRIVERS = ("encounter_id", "patient_nbr", "readmitted")
MIN_CATEGORY_LINES = 30


def case_mix_adjusted_readmission(weighted: DataFrame, min_visits: int = MIN_DEPARTMENT_VISITS) -> DataFrame:
    """Each known department's 30-day readmissions beside the number its patients' age and insulin mix predicts.

    A cohort's rate is taken over all departments, 'Unknown' and small ones
    included, so expected and actual readmissions agree in total. The window runs
    over one row per department and cohort, not over encounters.
    """
    cells = weighted.groupBy("medical_specialty", "age", "insulin").agg(
        F.sum("weight").alias("visits"), weighted_count(readmitted_within_30_days(), "weight").alias("readmitted")
    )
    cohort = Window.partitionBy("age", "insulin")
    rate = F.sum("readmitted").over(cohort) / F.sum("visits").over(cohort)
    by_department = (
        cells.withColumn("expected", F.col("visits") * rate)
        .groupBy("medical_specialty")
        .agg(
            F.sum("visits").cast("bigint").alias("total_visits"),
            F.sum("readmitted").cast("bigint").alias("readmit_30_day_count"),
            F.sum("expected").alias("expected_readmissions"),
        )
    )
    return (
        by_department.where((F.col("medical_specialty") != UNKNOWN_DEPARTMENT) & (F.col("total_visits") >= min_visits))
        .withColumn("observed_to_expected", F.try_divide("readmit_30_day_count", "expected_readmissions"))
        .orderBy(F.desc_nulls_last("observed_to_expected"), "medical_specialty")
    )


def readmission_driver_ranking(raw: DataFrame, min_lines: int = MIN_CATEGORY_LINES) -> DataFrame:
    """Raw columns by how strongly their values go with 30-day readmission: bias-corrected Cramér's V.

    Values are categories, NULL and '?' among them; those on fewer than `min_lines`
    lines count as one. Cells are counted per column and value before the shuffle,
    and everything after works on these counts.
    """
    columns = [c for c in RAW_TEXT_COLUMNS if c not in NOT_DRIVERS]
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), trim_spaces(c).alias("value")) for c in columns)))
    counts = (
        valid_raw_lines(raw)
        .select(F.coalesce(readmitted_within_30_days(), F.lit(False)).alias("readmitted"), cells.alias("cell"))
        .groupBy("cell.column_name", "cell.value")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("readmitted").alias("readmitted"))
    )
    # A struct keeps the NULL category apart from the merged one.
    category = F.when(F.col("lines") >= min_lines, F.struct("value"))
    counts = counts.groupBy("column_name", category.alias("category")).agg(F.sum("lines").alias("lines"), F.sum("readmitted").alias("readmitted"))
    column = Window.partitionBy("column_name")
    share = F.sum("readmitted").over(column) / F.sum("lines").over(column)
    deviation = F.try_divide(F.pow(F.col("readmitted") - F.col("lines") * F.col("share"), 2), F.col("lines") * F.col("share") * (1 - F.col("share")))
    tables = (
        counts.withColumn("share", share)
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("categories"), F.sum("lines").alias("n"), F.sum(deviation).alias("chi2"))
    )
    freedom, others = F.col("categories") - 1, F.col("n") - 1
    excess = F.greatest(F.lit(0.0), F.col("chi2") / F.col("n") - F.try_divide(freedom, others))
    most = F.least(freedom - F.try_divide(freedom * freedom, others), 1 - F.try_divide(F.lit(1), others))
    association = F.when((F.col("categories") >= 2) & F.col("chi2").isNotNull(), F.sqrt(F.try_divide(excess, most)))
    names = raw.sparkSession.createDataFrame([(c, c in CLEAN_COLUMNS) for c in columns], "column_name string, in_cleaned_layer boolean")
    return (
        names.join(tables.withColumn("association", association), "column_name", "left")
        .select("column_name", F.coalesce("categories", F.lit(0)).alias("categories"), "association", "in_cleaned_layer")
        .orderBy(F.desc_nulls_last("association"), "column_name")
    )
