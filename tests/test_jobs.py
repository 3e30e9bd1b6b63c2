"""Write jobs: outputs read back, reruns, registration, versions, the gate and upserts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duckdb_over
from wardstat import entrypoints as q
from wardstat.plans import duckdb_sql as sql
from wardstat.plans import jobs
from wardstat.sources.sinks import write_table
from wardstat.sources.tables import EncounterTables


def test_curated_jobs_write_what_the_queries_return(spark, sf001, scratch):
    t = EncounterTables(spark, sf001)
    for _ in range(2):
        report = jobs.operational_kpi_job(spark, t.clean(), t.code_lookup(), scratch, "jobs_test")
        report = report.unionByName(jobs.readmission_kpi_job(spark, t.clean(), t.raw(), scratch, "jobs_test"))
        counts = {r.table_name: r.row_count for r in report.collect()}
        assert set(counts) == set(jobs.CURATED_TABLES)
        for name in jobs.CURATED_TABLES:
            stored = spark.table(f"jobs_test.{name}").collect()
            assert len(stored) == counts[name]
            assert_same_rows(stored, getattr(q, name)(spark, sf001).collect(), name)


def test_refresh_builds_cleaned_layer_and_all_tables(spark, sf001, scratch):
    t = EncounterTables(spark, sf001)
    first = sorted(tuple(r) for r in jobs.raw_to_curated_refresh(spark, t.raw(), t.code_lookup(), scratch, "refresh_test").collect())
    second = sorted(tuple(r) for r in jobs.raw_to_curated_refresh(spark, t.raw(), t.code_lookup(), scratch, "refresh_test").collect())
    assert first == second
    expected = duckdb_over(sf001).sql(sql.RAW_TO_CURATED_REFRESH_SQL).fetchall()
    assert_same_rows(first, expected, "raw_to_curated_refresh")
    assert spark.table("refresh_test.encounter_cleaned").count() == dict(first)["encounter_cleaned"]


def test_registration_picks_up_added_columns(spark, scratch):
    path = os.path.join(scratch, "landing_files.parquet")
    write_table(spark.createDataFrame([(1, "a")], "file_id bigint, sender string"), path)
    before = jobs.register_layer_tables(spark, {"landing_files": path}, "reg_test").collect()
    assert [(r.column_name, r.position, r.data_type) for r in before] == [("file_id", 1, "bigint"), ("sender", 2, "string")]
    write_table(spark.createDataFrame([(1, "a", 7)], "file_id bigint, sender string, declared_rows int"), path)
    after = jobs.register_layer_tables(spark, {"landing_files": path}, "reg_test").collect()
    assert [(r.column_name, r.data_type) for r in after][-1] == ("declared_rows", "int")
    assert spark.table("reg_test.landing_files").columns == ["file_id", "sender", "declared_rows"]


def test_register_layer_reports_stored_names_and_types(spark, sf001):
    rows = q.register_layer_tables(spark, sf001).collect()
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("encounter_raw", "A1Cresult")] == "string"
    assert types[("encounter_raw", "ingested_at")] == "timestamp"
    assert types[("encounter_clean", "encounter_id")] == "bigint"
    assert types[("code_lookup", "code")] == "int"
    assert len([r for r in rows if r.table_name == "encounter_raw"]) == 35


def test_versions_are_kept_and_restorable(spark, sf001, scratch):
    t = EncounterTables(spark, sf001)
    first = jobs.versioned_curated_snapshot(spark, t.clean(), t.raw(), t.code_lookup(), scratch, "ver_test").collect()
    v1 = first[0].version
    small = t.clean().where(F.col("medical_specialty") == "Cardiology")
    second = jobs.versioned_curated_snapshot(spark, small, t.raw(), t.code_lookup(), scratch, "ver_test").collect()
    v2 = second[0].version
    assert v2 > v1 and len({r.version for r in second}) == 1
    assert jobs.committed_versions(spark, scratch) == [v1, v2]
    assert spark.table("ver_test.avg_length_of_stay_by_department").count() == 1
    old = jobs.read_version(spark, scratch, "avg_length_of_stay_by_department", v1).count()
    assert old == {r.table_name: r.row_count for r in first}["avg_length_of_stay_by_department"]
    jobs.restore_version(spark, scratch, v1, "ver_test")
    assert spark.table("ver_test.avg_length_of_stay_by_department").count() == old


def test_quality_gate_stops_publication_and_keeps_results(spark, sf001, scratch):
    t = EncounterTables(spark, sf001)
    failed = jobs.gated_publication(spark, t.clean(), t.raw(), t.code_lookup(), scratch, "gate_test")
    assert not all(r.passed for r in failed.collect())
    assert not os.path.exists(os.path.join(scratch, "avg_length_of_stay_by_department"))
    loose = {name: 1e12 for name in jobs.DEFAULT_CHECK_THRESHOLDS}
    passed = jobs.gated_publication(spark, t.clean(), t.raw(), t.code_lookup(), scratch, "gate_test", loose)
    assert all(r.passed for r in passed.collect())
    assert spark.table("gate_test.readmission_by_department").count() > 0
    assert len(os.listdir(os.path.join(scratch, "_quality_checks"))) == 2


def test_quality_checks_observe_what_the_audits_count(spark, sf001):
    t = EncounterTables(spark, sf001)
    seen = {r.check_name: r.observed for r in jobs.quality_checks(t.clean(), t.raw(), t.code_lookup()).collect()}
    rows = t.clean().count()
    admission, recovery = q.admission_join_coverage(spark, sf001).first(), q.raw_recovery_coverage(spark, sf001).first()
    assert seen == {
        "missing_specialty_share": t.clean().where("medical_specialty is null or medical_specialty = '?'").count() / rows,
        "unparsed_stay_share": q.standardized_encounters(spark, sf001).where("time_in_hospital is null").count() / rows,
        "unmatched_admission_share": admission.unmatched_rows / rows,
        "unmatched_recovery_share": recovery.unmatched_rows / rows,
        "repeated_key_rows": rows - t.clean().select("encounter_id").distinct().count(),
    }
    empty = jobs.quality_checks(t.clean().limit(0), t.raw(), t.code_lookup()).collect()
    assert {r.observed for r in empty} == {None, 0.0}
