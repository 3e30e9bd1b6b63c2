"""One function per published query: `(spark, table_root) -> DataFrame`.

`table_root` is the folder holding `encounter_raw.parquet`,
`encounter_clean.parquet`, `landing_files.parquet` and `code_lookup.parquet`.
Every function reads the tables it needs with their declared schemas and
returns a lazy DataFrame (jobs that write tables run their writes first and
return what they wrote).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.plans import answers, audits, certainty, drivers, encounters, insights, jobs, kpis, landing, patients, patterns, risk_model, running_counts, standing, upsert
from wardstat.session import shared_dir, state_dir
from wardstat.sources.tables import EncounterTables, table_path
from wardstat.streaming import jobs as streams


def _std(spark: SparkSession, root: str) -> DataFrame:
    return encounters.standardize_encounters(EncounterTables(spark, root).clean())


def _weighted(spark: SparkSession, root: str, attributes: tuple[str, ...] = ("age", "insulin")) -> DataFrame:
    t = EncounterTables(spark, root)
    return encounters.enriched_weights(encounters.standardize_encounters(t.clean()), t.raw(), attributes)


def _department_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    weighted = encounters.enriched_weights(
        encounters.standardize_encounters(t.clean()), t.raw(), attributes=()
    )
    return kpis.readmission_by_department(weighted)


# Row-level layers


def standardized_encounters(spark: SparkSession, root: str) -> DataFrame:
    return _std(spark, root)


def enriched_encounters(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return encounters.enriched_encounters(encounters.standardize_encounters(t.clean()), t.raw())


def typed_raw_encounters(spark: SparkSession, root: str) -> DataFrame:
    return encounters.typed_raw_encounters(EncounterTables(spark, root).raw())


def latest_encounter_versions(spark: SparkSession, root: str) -> DataFrame:
    return encounters.latest_encounter_versions(EncounterTables(spark, root).raw())


def resend_changes(spark: SparkSession, root: str) -> DataFrame:
    return encounters.resend_changes(EncounterTables(spark, root).raw())


def build_cleaned_layer_rows(spark: SparkSession, root: str) -> DataFrame:
    return encounters.build_cleaned(EncounterTables(spark, root).raw())


# Curated KPI tables


def avg_length_of_stay_by_department(spark: SparkSession, root: str) -> DataFrame:
    return kpis.avg_length_of_stay_by_department(_std(spark, root))


def patient_volume_by_admission_type(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return kpis.patient_volume_by_admission_type(encounters.standardize_encounters(t.clean()), t.code_lookup())


def readmission_by_department(spark: SparkSession, root: str) -> DataFrame:
    return _department_kpis(spark, root)


def readmission_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    return kpis.readmission_risk_profile(_weighted(spark, root))


def readmission_by_age(spark: SparkSession, root: str) -> DataFrame:
    return kpis.readmission_by_age(_weighted(spark, root, ("age",)))


def readmission_by_insulin(spark: SparkSession, root: str) -> DataFrame:
    return kpis.readmission_by_insulin(_weighted(spark, root, ("insulin",)))


def efficiency_score_bounds(spark: SparkSession, root: str) -> DataFrame:
    return kpis.efficiency_score_bounds(_department_kpis(spark, root))


def readmission_rollup_by_age(spark: SparkSession, root: str) -> DataFrame:
    return kpis.readmission_rollup_by_age(kpis.readmission_risk_profile(_weighted(spark, root)))


def overall_readmission_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.overall_readmission_rate(_std(spark, root))


def department_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    std = encounters.standardize_encounters(t.clean())
    return kpis.department_scorecard(
        kpis.avg_length_of_stay_by_department(std),
        kpis.readmission_by_department(encounters.enriched_weights(std, t.raw(), attributes=())),
    )


def readmission_by_admission_type(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return kpis.readmission_by_admission_type(encounters.standardize_encounters(t.clean()), t.code_lookup())


def distinct_patients_by_department(spark: SparkSession, root: str) -> DataFrame:
    return kpis.distinct_patients_by_department(_std(spark, root))


def approx_distinct_patients_by_department(spark: SparkSession, root: str) -> DataFrame:
    return kpis.approx_distinct_patients_by_department(_std(spark, root))


def los_distribution_by_department(spark: SparkSession, root: str) -> DataFrame:
    return kpis.los_distribution_by_department(_std(spark, root))


def median_length_of_stay_by_department(spark: SparkSession, root: str) -> DataFrame:
    return kpis.median_length_of_stay_by_department(_std(spark, root))


def approx_median_length_of_stay_by_department(spark: SparkSession, root: str) -> DataFrame:
    return kpis.approx_median_length_of_stay_by_department(_std(spark, root))


def department_kpi_drift(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    current = encounters.standardize_encounters(encounters.latest_encounter_versions(t.raw()))
    return kpis.department_kpi_drift(encounters.standardize_encounters(t.clean()), current)


def readmission_by_discharge_disposition(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return kpis.readmission_by_discharge_disposition(t.clean(), t.code_lookup())


def monthly_department_readmission_trend(spark: SparkSession, root: str) -> DataFrame:
    return kpis.monthly_department_readmission_trend(EncounterTables(spark, root).raw())


def case_mix_adjusted_readmission(spark: SparkSession, root: str) -> DataFrame:
    return drivers.case_mix_adjusted_readmission(_weighted(spark, root))


def readmission_driver_ranking(spark: SparkSession, root: str) -> DataFrame:
    return drivers.readmission_driver_ranking(EncounterTables(spark, root).raw())


def department_kpis_as_of(spark: SparkSession, root: str) -> DataFrame:
    raw = EncounterTables(spark, root).raw()
    return standing.department_kpis_as_of(encounters.encounter_history(raw), standing.month_starts(raw))


def department_resource_use(spark: SparkSession, root: str) -> DataFrame:
    return standing.department_resource_use(EncounterTables(spark, root).clean())


def shrunken_department_rates(spark: SparkSession, root: str) -> DataFrame:
    return standing.shrunken_department_rates(_std(spark, root))


# Insights and dashboard datasets


def excess_readmissions(spark: SparkSession, root: str) -> DataFrame:
    return insights.excess_readmissions(_department_kpis(spark, root))


def total_excess_readmissions(spark: SparkSession, root: str) -> DataFrame:
    return insights.total_excess_readmissions(insights.excess_readmissions(_department_kpis(spark, root)))


def efficiency_bands(spark: SparkSession, root: str) -> DataFrame:
    return insights.efficiency_bands(_department_kpis(spark, root))


def age_ranking(spark: SparkSession, root: str) -> DataFrame:
    return insights.age_ranking(kpis.readmission_by_age(_weighted(spark, root, ("age",))))


def highest_risk_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return insights.highest_risk_cohorts(kpis.readmission_risk_profile(_weighted(spark, root)))


def compare_departments(spark: SparkSession, root: str) -> DataFrame:
    return insights.compare_departments(_department_kpis(spark, root))


def visits_by_department(spark: SparkSession, root: str) -> DataFrame:
    return insights.visits_by_department(avg_length_of_stay_by_department(spark, root))


def stay_by_department(spark: SparkSession, root: str) -> DataFrame:
    return insights.stay_by_department(avg_length_of_stay_by_department(spark, root))


def admission_mix(spark: SparkSession, root: str) -> DataFrame:
    return insights.admission_mix(patient_volume_by_admission_type(spark, root))


def efficiency_scatter(spark: SparkSession, root: str) -> DataFrame:
    return insights.efficiency_scatter(_department_kpis(spark, root))


def rate_by_age(spark: SparkSession, root: str) -> DataFrame:
    return insights.rate_by_age(kpis.readmission_by_age(_weighted(spark, root, ("age",))))


# Audits, profiles and validation


def labelled_encounters(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return audits.labelled_encounters(t.clean(), t.code_lookup())


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.column_profile(EncounterTables(spark, root).raw())


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.approx_column_profile(EncounterTables(spark, root).raw())


def numeric_range_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.numeric_range_profile(EncounterTables(spark, root).raw())


def duplicate_encounter_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_encounter_keys(EncounterTables(spark, root).raw())


def duplicate_cleaned_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_cleaned_keys(EncounterTables(spark, root).clean())


def repeat_patients(spark: SparkSession, root: str) -> DataFrame:
    return audits.repeat_patients(EncounterTables(spark, root).clean())


def cleaned_snapshot_audit(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return audits.cleaned_snapshot_audit(t.clean(), t.raw())


def admission_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return audits.admission_join_coverage(encounters.standardize_encounters(t.clean()), t.code_lookup())


def raw_recovery_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return audits.raw_recovery_coverage(t.clean(), t.raw())


def reconcile_kpi_counts(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    std = encounters.standardize_encounters(t.clean())
    weighted = encounters.enriched_weights(std, t.raw())
    clean_rows = t.clean().agg(F.count(F.lit(1)).alias("source_rows"))
    enriched_rows = audits.raw_recovery_coverage(t.clean(), t.raw()).select(F.col("enriched_rows").alias("source_rows"))
    return audits.reconcile_counts(
        [
            ("avg_length_of_stay_by_department", kpis.avg_length_of_stay_by_department(std), "total_visits", clean_rows),
            (
                "patient_volume_by_admission_type",
                kpis.patient_volume_by_admission_type(std, t.code_lookup()),
                "total_visits",
                clean_rows,
            ),
            ("readmission_by_age", kpis.readmission_by_age(weighted), "total_patients", enriched_rows),
            ("readmission_by_insulin", kpis.readmission_by_insulin(weighted), "total_patients", enriched_rows),
        ]
    )


def file_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return audits.file_row_reconciliation(t.landing_files(), t.raw())


def quarantine_bad_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    bad = audits.quarantine_bad_raw_lines(t.raw(), t.code_lookup())
    return jobs.write_quarantine(spark, bad, _job_root(spark, "quarantine", root), "quarantine")


def specialty_variants(spark: SparkSession, root: str) -> DataFrame:
    return audits.specialty_variants(EncounterTables(spark, root).raw())


def sender_data_quality(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return audits.sender_data_quality(t.raw(), t.landing_files())


def sender_change_points(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return audits.sender_change_points(t.raw(), t.landing_files())


def admission_mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return audits.admission_mapping_audit(encounters.standardize_encounters(t.clean()), t.code_lookup())


# Jobs that write and register tables. Outputs go under the state folder
# (spark.wardstat.state.dir), in a subfolder per job and input root.


def _job_root(spark: SparkSession, job: str, root: str) -> str:
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return f"{state_dir(spark)}/{job}/{tag}"


def build_cleaned_layer(spark: SparkSession, root: str) -> DataFrame:
    name = jobs.build_cleaned_layer(
        spark, EncounterTables(spark, root).raw(), _job_root(spark, "cleaned_layer", root), "cleaned"
    )
    return spark.table(name)


def encounter_history(spark: SparkSession, root: str) -> DataFrame:
    history = encounters.encounter_history(EncounterTables(spark, root).raw())
    return jobs.write_history(spark, history, _job_root(spark, "history", root), "history")


def operational_kpi_job(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return jobs.operational_kpi_job(spark, t.clean(), t.code_lookup(), _job_root(spark, "curated", root), "curated")


def readmission_kpi_job(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return jobs.readmission_kpi_job(spark, t.clean(), t.raw(), _job_root(spark, "curated", root), "curated")


def raw_to_curated_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return jobs.raw_to_curated_refresh(spark, t.raw(), t.code_lookup(), _job_root(spark, "refresh", root), "refreshed")


def register_layer_tables(spark: SparkSession, root: str) -> DataFrame:
    names = ("encounter_raw", "encounter_clean", "landing_files", "code_lookup")
    return jobs.register_layer_tables(spark, {n: table_path(root, n) for n in names}, "layer")


def versioned_curated_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return jobs.versioned_curated_snapshot(
        spark, t.clean(), t.raw(), t.code_lookup(), _job_root(spark, "versioned", root), "curated_versions"
    )


def kpi_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    report = jobs.gated_publication(
        spark, t.clean(), t.raw(), t.code_lookup(), _job_root(spark, "gated", root), "curated_gated"
    )
    return report.drop("run")


def curated_sql_answers(spark: SparkSession, root: str) -> DataFrame:
    t, out = EncounterTables(spark, root), _job_root(spark, "answers", root)
    jobs.operational_kpi_job(spark, t.clean(), t.code_lookup(), f"{out}/curated", "curated_asked")
    jobs.readmission_kpi_job(spark, t.clean(), t.raw(), f"{out}/curated", "curated_asked")
    return answers.answer_statements(spark, answers.STATEMENTS, "curated_asked", f"{out}/answers")


def distinct_patients_any_group(spark: SparkSession, root: str) -> DataFrame:
    latest = encounters.latest_encounter_versions(EncounterTables(spark, root).raw())
    return patients.distinct_patients_any_group(patients.store_patient_summaries(spark, latest, _job_root(spark, "patients", root)))


def incremental_curated_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return running_counts.apply_landed_files(spark, t.raw(), t.code_lookup(), _job_root(spark, "running_counts", root))


def cleaned_layer_upsert(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return upsert.upsert_cleaned(spark, t.clean(), t.raw(), _job_root(spark, "upsert", root))


# Streams over the landed raw lines, run until everything landed is processed.


def stream_raw_to_cleaned(spark: SparkSession, root: str) -> DataFrame:
    base = _job_root(spark, "stream_cleaned", root)
    return streams.stream_raw_to_cleaned(spark, table_path(root, "encounter_raw"), f"{base}/sink", f"{base}/checkpoint")


def stream_department_counts(spark: SparkSession, root: str) -> DataFrame:
    base = _job_root(spark, "stream_departments", root)
    return streams.stream_department_counts(spark, table_path(root, "encounter_raw"), f"{base}/sink", f"{base}/checkpoint")


def stream_daily_landing_volume(spark: SparkSession, root: str) -> DataFrame:
    base = _job_root(spark, "stream_volume", root)
    return streams.stream_daily_landing_volume(spark, table_path(root, "encounter_raw"), f"{base}/sink", f"{base}/checkpoint")


def event_driven_curated_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    base = _job_root(spark, "event_refresh", root)
    return streams.event_driven_curated_refresh(
        spark, table_path(root, "encounter_raw"), t.clean(), t.raw(), t.code_lookup(), base, f"{base}/checkpoint"
    )


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    return landing.late_file_report(EncounterTables(spark, root).landing_files())


# Readmission risk model


def readmission_risk_model(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    return risk_model.risk_model_summary(risk_model.encounter_features(t.clean(), t.raw()))


def risk_scored_encounters(spark: SparkSession, root: str) -> DataFrame:
    t = EncounterTables(spark, root)
    shared_dir(spark)  # checkpoints go there
    features = risk_model.encounter_features(t.clean(), t.raw()).checkpoint()  # fitting, quantiles and scores all read them
    model = risk_model.fit_risk_model(features)
    return risk_model.score_encounters(model, features)


def diagnosis_patterns(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)  # checkpoints go there
    return patterns.diagnosis_patterns(EncounterTables(spark, root).raw())


def readmission_rate_intervals(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)  # checkpoints go there
    weighted = _weighted(spark, root, attributes=())
    return certainty.readmission_rate_intervals(kpis.readmission_by_department(weighted), weighted)
