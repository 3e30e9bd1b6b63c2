"""Every query that has a SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duckdb_over
from wardstat import entrypoints as q
from wardstat.plans import duckdb_sql as sql

STATED = [
    "standardized_encounters",
    "enriched_encounters",
    "typed_raw_encounters",
    "build_cleaned_layer_rows",
    "latest_encounter_versions",
    "resend_changes",
    "avg_length_of_stay_by_department",
    "patient_volume_by_admission_type",
    "readmission_by_department",
    "readmission_risk_profile",
    "readmission_by_age",
    "readmission_by_insulin",
    "efficiency_score_bounds",
    "readmission_rollup_by_age",
    "overall_readmission_rate",
    "visits_by_department",
    "stay_by_department",
    "admission_mix",
    "efficiency_scatter",
    "rate_by_age",
    "department_scorecard",
    "readmission_by_admission_type",
    "distinct_patients_by_department",
    "los_distribution_by_department",
    "median_length_of_stay_by_department",
    "department_kpi_drift",
    "age_ranking",
    "labelled_encounters",
    "column_profile",
    "numeric_range_profile",
    "duplicate_encounter_keys",
    "duplicate_cleaned_keys",
    "repeat_patients",
    "admission_join_coverage",
    "raw_recovery_coverage",
    "reconcile_kpi_counts",
    "file_row_reconciliation",
    "quarantine_bad_raw_lines",
    "specialty_variants",
    "late_file_report",
    "cleaned_layer_upsert",
    "build_cleaned_layer",
    "department_resource_use",
    "department_kpis_as_of",
]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_over(odd)


@pytest.mark.parametrize("name", STATED)
def test_matches_sql_at_sf001(spark, sf001, duck_sf001, name):
    rows = getattr(q, name)(spark, sf001).collect()
    expected = duck_sf001.sql(getattr(sql, f"{name.upper()}_SQL")).fetchall()
    assert_same_rows(rows, expected, name)


@pytest.mark.parametrize("name", STATED)
def test_matches_sql_on_odd_tables(spark, odd, duck_odd, name):
    rows = getattr(q, name)(spark, odd).collect()
    expected = duck_odd.sql(getattr(sql, f"{name.upper()}_SQL")).fetchall()
    assert_same_rows(rows, expected, name)
