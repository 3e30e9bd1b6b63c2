"""Curated KPI tables and the measures derived from them.

Inputs are the standardized encounters (`std`, one row per cleaned row) or the
enriched encounters in counted form (`weighted`, see
`encounters.enriched_weights`), where each row carries the number of enriched
rows it stands for. Every count below is a sum of weights, so the results equal
the row-level definitions while the join fan-out never materializes.

The curated tables take `within`: columns that tell several states of the encounters
apart. Each state then gets its own table, all of them in one frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.measures import (
    any_readmission,
    percent,
    readmitted_within_30_days,
    weighted_count,
)
from wardstat.functions.text import standardize_text
from wardstat.operators.aggregate import bucket_rare, rollup_rate, weighted_mean, with_rates
from wardstat.operators.lookup import code_dimension, label_codes
from wardstat.operators.scale import composite_score, min_max_scale
from wardstat.plans.encounters import CLEAN_COLUMNS, cleaned_columns, valid_raw_lines

UNKNOWN_DEPARTMENT = "Unknown"
# Efficiency score weights: half length of stay, half 30-day readmission rate.
EFFICIENCY_WEIGHTS = (0.5, 0.5)
# Minimum sizes used by the curated tables.
MIN_DEPARTMENT_VISITS = 200
MIN_COHORT_SIZE = 30
RARE_ADMISSION_TYPE_BELOW = 500


def _outcome_sums(weight: str | None, total: str) -> list:
    """total rows, 30-day and any-readmission counts, weighted or not."""
    if weight is None:
        return [
            F.count(F.lit(1)).alias(total),
            F.count_if(readmitted_within_30_days()).alias("readmit_30_day_count"),
            F.count_if(any_readmission()).alias("any_readmit_count"),
        ]
    return [
        F.sum(weight).cast("bigint").alias(total),
        weighted_count(readmitted_within_30_days(), weight).alias("readmit_30_day_count"),
        weighted_count(any_readmission(), weight).alias("any_readmit_count"),
    ]


def avg_length_of_stay_by_department(std: DataFrame, weight: str | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Mean stay (2 places) and visits per department, 'Unknown' included; busiest first.

    With `weight`, each input row stands for that many encounters (a pre-aggregated grain).
    """
    if weight is None:
        mean, visits = F.avg("time_in_hospital"), F.count(F.lit(1))
    else:
        mean, visits = weighted_mean("time_in_hospital", weight), F.sum(weight).cast("bigint")
    return (
        std.groupBy(*within, "medical_specialty")
        .agg(F.round(mean, 2).alias("avg_length_of_stay_days"), visits.alias("total_visits"))
        .orderBy(*within, F.desc("total_visits"), F.asc("medical_specialty"))
    )


def admission_type_counts(
    std: DataFrame, lookup: DataFrame, extra_aggs: Sequence = (), weight: str | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Rows per admission type label (NULL label for unparsed or unlabelled codes).

    Facts are first reduced to one row per code, so the label join touches a
    handful of rows whatever the table size; labels repeated across codes merge.
    """
    visits = F.count(F.lit(1)) if weight is None else F.sum(weight).cast("bigint")
    per_code = std.groupBy(*within, "admission_type_id").agg(visits.alias("total_visits"), *extra_aggs)
    labelled = label_codes(
        per_code, "admission_type_id", code_dimension(lookup, "admission_type", "admission_type"), "admission_type"
    )
    sum_cols = [c for c in per_code.columns if c not in (*within, "admission_type_id")]
    return labelled.groupBy(*within, "admission_type").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in sum_cols]
    )


def patient_volume_by_admission_type(
    std: DataFrame, lookup: DataFrame, below: int = RARE_ADMISSION_TYPE_BELOW, weight: str | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Visits per admission label; labels under `below` visits merge into 'Other'."""
    per_label = admission_type_counts(std, lookup, weight=weight, within=within)
    return bucket_rare(
        per_label, "admission_type", "total_visits", below, name="admission_type_bucketed", within=within
    ).orderBy(*within, F.desc("total_visits"), F.asc_nulls_first("admission_type_bucketed"))


def readmission_by_admission_type(std: DataFrame, lookup: DataFrame) -> DataFrame:
    """Readmission counts and rates per admission label, unbucketed, no minimum."""
    per_label = admission_type_counts(
        std,
        lookup,
        extra_aggs=[
            F.count_if(readmitted_within_30_days()).alias("readmit_30_day_count"),
            F.count_if(any_readmission()).alias("any_readmit_count"),
        ],
    )
    return with_rates(
        per_label,
        {
            "readmit_30_day_rate_pct": ("readmit_30_day_count", "total_visits"),
            "any_readmit_rate_pct": ("any_readmit_count", "total_visits"),
        },
    ).orderBy(F.desc("total_visits"), F.asc_nulls_first("admission_type"))


def readmission_by_department(
    weighted: DataFrame,
    min_visits: int = MIN_DEPARTMENT_VISITS,
    weights: tuple[float, float] = EFFICIENCY_WEIGHTS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Per known department with at least `min_visits` enriched rows: visits, mean
    stay, readmission counts and rates, and a 0-100 efficiency score.

    The score min-max scales the rounded mean stay and rounded 30-day rate over
    the qualifying departments and combines them with `weights`.
    """
    per_dept = (
        weighted.where(F.col("medical_specialty") != F.lit(UNKNOWN_DEPARTMENT))
        .groupBy(*within, "medical_specialty")
        .agg(
            *_outcome_sums("weight", "total_visits"),
            weighted_mean("time_in_hospital", "weight").alias("_mean_stay"),
        )
        .where(F.col("total_visits") >= F.lit(min_visits))
    )
    rated = with_rates(
        per_dept.withColumn("avg_los_days", F.round("_mean_stay", 2)),
        {
            "readmit_30_day_rate_pct": ("readmit_30_day_count", "total_visits"),
            "any_readmit_rate_pct": ("any_readmit_count", "total_visits"),
        },
    )
    scaled = min_max_scale(rated, ["avg_los_days", "readmit_30_day_rate_pct"], within=within)
    scored = composite_score(
        scaled,
        {"avg_los_days_scaled": weights[0], "readmit_30_day_rate_pct_scaled": weights[1]},
        "efficiency_score",
    )
    return scored.select(
        *within,
        "medical_specialty",
        "total_visits",
        "avg_los_days",
        "readmit_30_day_count",
        "any_readmit_count",
        "readmit_30_day_rate_pct",
        "any_readmit_rate_pct",
        "efficiency_score",
    ).orderBy(*within, F.desc("total_visits"), F.asc("medical_specialty"))


def _readmission_by(weighted: DataFrame, by: Sequence[str], with_any: bool) -> DataFrame:
    sums = _outcome_sums("weight", "total_patients")
    if not with_any:
        sums = sums[:2]
    rates = {"readmit_30_day_rate_pct": ("readmit_30_day_count", "total_patients")}
    if with_any:
        rates["any_readmit_rate_pct"] = ("any_readmit_count", "total_patients")
    return with_rates(weighted.groupBy(*by).agg(*sums), rates)


def readmission_risk_profile(weighted: DataFrame, min_patients: int = MIN_COHORT_SIZE, within: Sequence[str] = ()) -> DataFrame:
    """Readmission counts and rates per (age, insulin) cohort of at least `min_patients` rows."""
    return (
        _readmission_by(weighted, [*within, "age", "insulin"], with_any=True)
        .where(F.col("total_patients") >= F.lit(min_patients))
        .select(
            *within,
            "age",
            "insulin",
            "total_patients",
            "readmit_30_day_count",
            "any_readmit_count",
            "readmit_30_day_rate_pct",
            "any_readmit_rate_pct",
        )
        .orderBy(*within, F.asc_nulls_first("age"), F.asc_nulls_first("insulin"))
    )


def readmission_by_age(weighted: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """30-day readmission count and rate per age band, NULL band included, no minimum."""
    return (
        _readmission_by(weighted, [*within, "age"], with_any=False)
        .select(*within, "age", "total_patients", "readmit_30_day_count", "readmit_30_day_rate_pct")
        .orderBy(*within, F.asc_nulls_first("age"))
    )


def readmission_by_insulin(weighted: DataFrame) -> DataFrame:
    """30-day readmission count and rate per insulin status over all enriched rows."""
    return (
        _readmission_by(weighted, ["insulin"], with_any=False)
        .select("insulin", "total_patients", "readmit_30_day_count", "readmit_30_day_rate_pct")
        .orderBy(F.desc("readmit_30_day_rate_pct"), F.asc("insulin"))
    )


def efficiency_score_bounds(department_kpis: DataFrame) -> DataFrame:
    """The four bounds behind the efficiency score and the number of scored departments."""
    return department_kpis.agg(
        F.min("avg_los_days").alias("los_min"),
        F.max("avg_los_days").alias("los_max"),
        F.min("readmit_30_day_rate_pct").alias("rate_min"),
        F.max("readmit_30_day_rate_pct").alias("rate_max"),
        F.count(F.lit(1)).alias("qualifying_departments"),
    )


def readmission_rollup_by_age(risk_profile: DataFrame) -> DataFrame:
    """Age-band 30-day rate from stored cohort counts, never from stored rates."""
    return (
        rollup_rate(
            risk_profile, ["age"], "readmit_30_day_count", "total_patients", "readmit_30_day_rate_pct"
        )
        .select("age", "total_patients", "readmit_30_day_count", "readmit_30_day_rate_pct")
        .orderBy(F.asc_nulls_first("age"))
    )


def overall_readmission_rate(std: DataFrame) -> DataFrame:
    """One system-wide row over all standardized encounters."""
    totals = std.agg(
        *_outcome_sums(None, "total_visits"),
        F.round(F.avg("time_in_hospital"), 2).alias("avg_los_days"),
    )
    return with_rates(
        totals,
        {
            "readmit_30_day_rate_pct": ("readmit_30_day_count", "total_visits"),
            "any_readmit_rate_pct": ("any_readmit_count", "total_visits"),
        },
    ).select(
        "total_visits",
        "avg_los_days",
        "readmit_30_day_count",
        "any_readmit_count",
        "readmit_30_day_rate_pct",
        "any_readmit_rate_pct",
    )


def department_scorecard(los_by_department: DataFrame, department_kpis: DataFrame) -> DataFrame:
    """Stay and volume of every department, with its rates and score where scored."""
    scored = department_kpis.select(
        "medical_specialty", "readmit_30_day_rate_pct", "any_readmit_rate_pct", "efficiency_score"
    )
    return (
        los_by_department.join(scored, "medical_specialty", "left")
        .select(
            "medical_specialty",
            "total_visits",
            "avg_length_of_stay_days",
            "readmit_30_day_rate_pct",
            "any_readmit_rate_pct",
            "efficiency_score",
        )
        .orderBy(F.desc("total_visits"), F.asc("medical_specialty"))
    )


def distinct_patients_by_department(std: DataFrame) -> DataFrame:
    """Visits, exact distinct patients and visits per patient per department."""
    return (
        std.groupBy("medical_specialty")
        .agg(
            F.count(F.lit(1)).alias("total_visits"),
            F.count_distinct("patient_nbr").alias("distinct_patients"),
        )
        .withColumn(
            "visits_per_patient",
            F.try_divide(F.col("total_visits").cast("double"), F.col("distinct_patients")),
        )
        .orderBy(F.desc("total_visits"), F.asc("medical_specialty"))
    )


def approx_distinct_patients_by_department(std: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Visits and a HyperLogLog++ estimate of distinct patients per department."""
    return (
        std.groupBy("medical_specialty")
        .agg(
            F.count(F.lit(1)).alias("total_visits"),
            F.approx_count_distinct("patient_nbr", rsd).cast("double").alias("distinct_patients_estimate"),
        )
        .orderBy(F.desc("total_visits"), F.asc("medical_specialty"))
    )


def los_distribution_by_department(std: DataFrame) -> DataFrame:
    """Visits and share of the department per (department, stay) pair, NULL stay included."""
    per_pair = std.groupBy("medical_specialty", "time_in_hospital").agg(
        F.count(F.lit(1)).alias("visits")
    )
    dept_total = F.sum("visits").over(Window.partitionBy("medical_specialty"))
    return per_pair.withColumn("share_pct", percent(F.col("visits"), dept_total)).orderBy(
        "medical_specialty", F.asc_nulls_first("time_in_hospital")
    )


def median_length_of_stay_by_department(std: DataFrame) -> DataFrame:
    """Exact lower median stay per department: the smallest v with half the stays <= v.

    Stays are counted per (department, value) first, so the window runs over
    distinct values, not over every visit of a large department.
    """
    per_value = (
        std.where(F.col("time_in_hospital").isNotNull())
        .groupBy("medical_specialty", "time_in_hospital")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dept = Window.partitionBy("medical_specialty")
    upto = dept.orderBy("time_in_hospital").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.withColumns(
        {"_below": F.sum("n").over(upto), "stay_count": F.sum("n").over(dept)}
    )
    return (
        ranked.groupBy("medical_specialty")
        .agg(
            F.first("stay_count").alias("stay_count"),
            F.min(
                F.when(F.col("_below") * 2 >= F.col("stay_count"), F.col("time_in_hospital"))
            ).alias("median_stay_days"),
        )
        .orderBy("medical_specialty")
    )


def approx_median_length_of_stay_by_department(std: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median stay per department from mergeable quantile sketches (rank error 1/accuracy)."""
    return (
        std.where(F.col("time_in_hospital").isNotNull())
        .groupBy("medical_specialty")
        .agg(
            F.count(F.lit(1)).alias("stay_count"),
            F.percentile_approx("time_in_hospital", 0.5, accuracy).alias("approx_median_stay_days"),
        )
        .orderBy("medical_specialty")
    )


def department_kpi_drift(std: DataFrame, current_std: DataFrame) -> DataFrame:
    """Visits and 30-day rate per department: cleaned snapshot against current versions."""

    def summary(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.groupBy("medical_specialty")
            .agg(
                F.count(F.lit(1)).alias(f"{prefix}_visits"),
                F.count_if(readmitted_within_30_days()).alias(f"_{prefix}_r30"),
            )
            .withColumn(f"{prefix}_rate_pct", percent(f"_{prefix}_r30", f"{prefix}_visits"))
        )

    joined = summary(std, "snapshot").join(summary(current_std, "current"), "medical_specialty", "full")
    return joined.select(
        "medical_specialty",
        F.coalesce("snapshot_visits", F.lit(0)).cast("bigint").alias("snapshot_visits"),
        F.coalesce("current_visits", F.lit(0)).cast("bigint").alias("current_visits"),
        "snapshot_rate_pct",
        "current_rate_pct",
        F.round(F.col("current_rate_pct") - F.col("snapshot_rate_pct"), 1).alias("rate_change_pct"),
    ).orderBy(F.desc("current_visits"), F.asc("medical_specialty"))


def readmission_by_discharge_disposition(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Readmission counts and rates per discharge disposition label; codes without a label form one NULL row.

    Rows are counted per code before labels are joined, so only codes travel.
    """
    per_code = clean.groupBy("discharge_disposition_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(readmitted_within_30_days()).alias("r30"),
        F.count_if(any_readmission()).alias("anyr"),
    )
    labels = code_dimension(lookup, "discharge_disposition", "discharge_disposition")
    per_label = label_codes(per_code, "discharge_disposition_id", labels, "discharge_disposition").groupBy("discharge_disposition").agg(
        F.sum("n").alias("total_visits"), F.sum("r30").alias("readmit_30_day_count"), F.sum("anyr").alias("any_readmit_count")
    )
    rates = {"readmit_30_day_rate_pct": ("readmit_30_day_count", "total_visits"), "any_readmit_rate_pct": ("any_readmit_count", "total_visits")}
    return with_rates(per_label, rates).orderBy(F.desc("total_visits"), F.asc_nulls_first("discharge_disposition"))


def monthly_department_readmission_trend(raw: DataFrame) -> DataFrame:
    """30-day rate per department and UTC month from current versions, beside the rate first reported.

    One aggregation per encounter gives its current version, its first outcome and
    whether it came in more than one file.
    """
    lines = valid_raw_lines(raw).select(*cleaned_columns(raw), "file_id", "ingested_at")
    values = [c for c in CLEAN_COLUMNS if c != "encounter_id"]
    per_encounter = lines.groupBy("encounter_id").agg(
        F.max(F.struct("ingested_at", "file_id", *values)).alias("now"),
        F.min(F.struct("ingested_at", "file_id", "readmitted")).alias("first"),
        (F.min("file_id") < F.max("file_id")).alias("corrected"),
    )
    epoch = F.lit("1970-01-01").cast("date")
    month = F.trunc(F.date_add(epoch, F.floor(F.unix_seconds("now.ingested_at") / 86400).cast("int")), "month")
    per_month = per_encounter.groupBy(
        standardize_text(F.col("now.medical_specialty")).alias("medical_specialty"),
        F.timestamp_seconds(F.date_diff(month, epoch).cast("bigint") * 86400).alias("month_start"),
    ).agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_if("corrected").alias("corrected_visits"),
        F.count_if(readmitted_within_30_days(F.col("now.readmitted"))).alias("readmit_30_day_count"),
        F.count_if(readmitted_within_30_days(F.col("first.readmitted"))).alias("first_count"),
    )
    rates = {"readmit_30_day_rate_pct": ("readmit_30_day_count", "total_visits"), "first_reported_rate_pct": ("first_count", "total_visits")}
    return with_rates(per_month, rates).drop("first_count").orderBy("medical_specialty", "month_start")
