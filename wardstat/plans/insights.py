"""Questions asked of the curated KPI tables, and the datasets behind the dashboard."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.rank import top_k
from wardstat.operators.scale import band

# 30-day readmission rate (%) used as the benchmark for excess readmissions.
BENCHMARK_RATE_PCT = 7.9
# Departments need this many visits to be compared against the benchmark or banded.
LARGE_DEPARTMENT_VISITS = 500
# Efficiency bands: lower bounds of the score, best first, and the fallback label.
EFFICIENCY_BANDS = ((80, "High Efficiency"), (50, "Medium Efficiency"))
LOWEST_BAND = "Low Efficiency"
# Insulin statuses that mark a change in dosage.
INSULIN_CHANGES = ("Up", "Down")
HIGH_RISK_MIN_PATIENTS = 100
HIGH_RISK_TOP = 10
# Departments compared head to head.
COMPARED_DEPARTMENTS = (
    "Cardiology",
    "ObstetricsandGynecology",
    "Nephrology",
    "InternalMedicine",
    "Family/GeneralPractice",
    "Emergency/Trauma",
)


def excess_readmissions(
    department_kpis: DataFrame,
    benchmark: float = BENCHMARK_RATE_PCT,
    min_visits: int = LARGE_DEPARTMENT_VISITS,
) -> DataFrame:
    """Readmissions above the benchmark rate per large department, largest first.

    Excess is (rate - benchmark) / 100 * visits from the stored, rounded rate,
    rounded half-up to a whole number and kept as a double.
    """
    rate = F.col("readmit_30_day_rate_pct")
    return (
        department_kpis.where((rate > F.lit(benchmark)) & (F.col("total_visits") >= F.lit(min_visits)))
        .select(
            "medical_specialty",
            "total_visits",
            "readmit_30_day_rate_pct",
            "readmit_30_day_count",
            F.round((rate - F.lit(benchmark)) / F.lit(100) * F.col("total_visits"), 0).alias(
                "excess_readmissions"
            ),
        )
        .orderBy(F.desc("excess_readmissions"), F.asc("medical_specialty"))
    )


def total_excess_readmissions(excess: DataFrame) -> DataFrame:
    """Headline row: summed (already rounded) excess and the number of departments."""
    return excess.agg(
        F.sum("excess_readmissions").alias("total_excess_readmissions"),
        F.count(F.lit(1)).alias("departments_above_benchmark"),
    )


def efficiency_bands(
    department_kpis: DataFrame,
    min_visits: int = LARGE_DEPARTMENT_VISITS,
    cuts: Sequence[tuple[float, str]] = EFFICIENCY_BANDS,
) -> DataFrame:
    """Large departments labelled by stored score (not rescaled), best first."""
    large = department_kpis.where(F.col("total_visits") >= F.lit(min_visits)).select(
        "medical_specialty", "total_visits", "avg_los_days", "readmit_30_day_rate_pct", "efficiency_score"
    )
    return band(large, "efficiency_score", cuts, LOWEST_BAND, "efficiency_band").orderBy(
        F.desc_nulls_last("efficiency_score"), F.asc("medical_specialty")
    )


def age_ranking(by_age: DataFrame) -> DataFrame:
    """All age bands by descending 30-day rate; ties by age, NULL first."""
    return by_age.select(
        "age", "total_patients", "readmit_30_day_count", "readmit_30_day_rate_pct"
    ).orderBy(F.desc_nulls_last("readmit_30_day_rate_pct"), F.asc_nulls_first("age"))


def highest_risk_cohorts(
    risk_profile: DataFrame,
    statuses: Sequence[str] = INSULIN_CHANGES,
    min_patients: int = HIGH_RISK_MIN_PATIENTS,
    k: int = HIGH_RISK_TOP,
) -> DataFrame:
    """The `k` highest-rate cohorts with an insulin change and at least `min_patients` rows."""
    candidates = risk_profile.where(
        F.col("insulin").isin(*statuses) & (F.col("total_patients") >= F.lit(min_patients))
    ).select("age", "insulin", "total_patients", "readmit_30_day_rate_pct")
    return top_k(
        candidates,
        [F.desc_nulls_last("readmit_30_day_rate_pct"), F.asc_nulls_first("age"), F.asc_nulls_first("insulin")],
        k,
    )


def compare_departments(department_kpis: DataFrame, names: Sequence[str] = COMPARED_DEPARTMENTS) -> DataFrame:
    """Named departments head to head, best score first; absent names stay absent."""
    return (
        department_kpis.where(F.col("medical_specialty").isin(*names))
        .select("medical_specialty", "total_visits", "avg_los_days", "readmit_30_day_rate_pct", "efficiency_score")
        .orderBy(F.desc_nulls_last("efficiency_score"), F.asc("medical_specialty"))
    )


def visits_by_department(los_by_department: DataFrame) -> DataFrame:
    return los_by_department.select("medical_specialty", "total_visits").orderBy(
        F.desc("total_visits"), F.asc("medical_specialty")
    )


def stay_by_department(los_by_department: DataFrame) -> DataFrame:
    return los_by_department.select("medical_specialty", "avg_length_of_stay_days")


def admission_mix(volume_by_type: DataFrame) -> DataFrame:
    return volume_by_type.select("admission_type_bucketed", "total_visits")


def efficiency_scatter(department_kpis: DataFrame) -> DataFrame:
    return department_kpis.select(
        "medical_specialty", "avg_los_days", "readmit_30_day_rate_pct", "total_visits"
    )


def rate_by_age(by_age: DataFrame) -> DataFrame:
    return by_age.select("age", "readmit_30_day_rate_pct")


def ask(spark: SparkSession, database: str, question: str) -> DataFrame:
    """Answer one of `QUESTIONS` from the curated tables registered in `database`."""
    table, answer = QUESTIONS[question]
    return answer(spark.table(f"{database}.{table}"))


QUESTIONS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "excess_readmissions": ("readmission_by_department", excess_readmissions),
    "total_excess_readmissions": ("readmission_by_department", lambda kpis: total_excess_readmissions(excess_readmissions(kpis))),
    "efficiency_bands": ("readmission_by_department", efficiency_bands),
    "compare_departments": ("readmission_by_department", compare_departments),
    "age_ranking": ("readmission_by_age", age_ranking),
    "highest_risk_cohorts": ("readmission_risk_profile", highest_risk_cohorts),
}
