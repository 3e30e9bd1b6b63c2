"""Jobs that keep state, parsing at the edges, and the per-label, per-month and per-sender reports, on rows made up here."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from wardstat import entrypoints as q
from wardstat.functions.text import parse_decimal, parse_integer
from wardstat.plans import audits, encounters, insights, jobs, kpis, risk_model
from wardstat.session import state_dir
from wardstat.sources.sinks import register_table
from wardstat.sources.tables import CLEAN_SCHEMA, RAW_SCHEMA, EncounterTables

UTC = dt.timezone.utc


def raw_lines(spark, rows):
    """Raw lines from dicts; fields left out are NULL."""
    base = {f.name: None for f in RAW_SCHEMA.fields}
    return spark.createDataFrame([tuple((base | r)[f.name] for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)


def at(day, month=1):
    return dt.datetime(2025, month, day, 12, tzinfo=UTC)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_state_outlives_the_application(scratch, odd):
    code = f"""
from wardstat.session import create_session
from wardstat import entrypoints as q
spark = create_session(master="local[2]", shuffle_partitions=4)
print("ROWS", q.stream_daily_landing_volume(spark, {odd!r}).agg({{"lines": "sum"}}).first()[0])
"""
    submit = f"--conf spark.wardstat.state.dir={scratch}/state --conf spark.ui.enabled=false --conf spark.sql.warehouse.dir={scratch}/warehouse pyspark-shell"
    found = []
    for _ in range(2):
        run = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit}, capture_output=True, text=True, check=True)
        batches = [d for _, dirs, _ in os.walk(f"{scratch}/state") for d in dirs if d.startswith("batch_id=")]
        found.append((run.stdout.split("ROWS")[1].strip(), batches))
    assert found[0] == found[1] and found[0][1]


def test_a_final_newline_is_not_part_of_a_number(spark):
    df = spark.createDataFrame([("123\n",), (" 3 ",), ("3.0\n",)], "v string")
    assert [tuple(r) for r in df.select(parse_integer("v"), parse_decimal("v")).collect()] == [(None, None), (3, 3.0), (None, None)]


def test_columns_added_by_later_files_are_registered(spark, scratch):
    for i in range(4):
        spark.range(3).coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    spark.range(3).withColumn("added", F.lit("x")).coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    assert spark.table(register_table(spark, "growing", "t", f"{scratch}/t")).columns == ["id", "added"]


def test_quarantine_is_a_table(spark, odd):
    returned = q.quarantine_bad_raw_lines(spark, odd)
    assert rows_of(returned) == rows_of(spark.table("quarantine.bad_raw_lines"))
    assert {r.reason for r in returned.collect()} <= {"bad_encounter_id", "bad_length_of_stay", "unlabelled_admission_type"}


def test_questions_on_registered_tables(spark, sf001, scratch):
    t = EncounterTables(spark, sf001)
    jobs.readmission_kpi_job(spark, t.clean(), t.raw(), scratch, "asked")
    for question in insights.QUESTIONS:
        assert list(map(tuple, insights.ask(spark, "asked", question).collect())) == list(map(tuple, getattr(q, question)(spark, sf001).collect()))


def test_tied_scores_at_the_top_are_followed_up(spark):
    class Fixed:
        """A model that gives a third of the encounters the same highest risk."""

        def transform(self, df):
            from pyspark.ml.functions import array_to_vector

            risk = F.when(F.col("encounter_id") % 3 == 0, 0.9).otherwise(F.col("encounter_id") / 10000)
            return df.withColumn("probability", array_to_vector(F.array(1 - risk, risk)))

    features = spark.range(300).select(F.col("id").alias("encounter_id"), *[F.lit(None).cast("string").alias(c) for c in ("medical_specialty", "age", "insulin", "time_in_hospital", "admission_type_id", "readmitted")])
    flagged = risk_model.score_encounters(Fixed(), features).where("follow_up")
    assert {r.encounter_id % 3 for r in flagged.collect()} == {0} and flagged.count() == 100


@pytest.fixture(scope="module")
def versions(spark):
    """Encounter 1 is corrected in a second file, encounter 2 comes once, one line has no id."""
    line = {"medical_specialty": "Cardiology", "time_in_hospital": "3", "patient_nbr": "7"}
    return raw_lines(
        spark,
        [
            line | {"encounter_id": "1", "readmitted": "<30", "file_id": 1, "ingested_at": at(5)},
            line | {"encounter_id": " 1", "readmitted": "NO", "file_id": 2, "ingested_at": at(9, 2)},
            line | {"encounter_id": "2", "readmitted": "<30", "file_id": 2, "ingested_at": at(9, 2), "medical_specialty": "a,b"},
            {"file_id": 3, "ingested_at": at(9, 2)},
        ],
    )


def test_monthly_trend(spark, versions):
    got = kpis.monthly_department_readmission_trend(versions).collect()
    assert [(r.medical_specialty, r.month_start.month, r.total_visits, r.corrected_visits, r.readmit_30_day_rate_pct, r.first_reported_rate_pct) for r in got] == [
        ("Cardiology", 2, 1, 1, 0.0, 100.0), ("a,b", 2, 1, 0, 100.0, 100.0)
    ]


def test_history_has_one_open_version_per_encounter(spark, versions):
    got = encounters.encounter_history(versions).orderBy("encounter_id", "valid_from").collect()
    assert [(r.encounter_id, r.readmitted, r.file_id, r.valid_to is None) for r in got] == [(1, "<30", 1, False), (1, "NO", 2, True), (2, "<30", 2, True)]
    assert got[0].valid_to == got[1].valid_from


def test_history_of_many_lines_is_sorted_in_more_tasks(spark, versions, monkeypatch):
    monkeypatch.setattr(encounters, "LINES_PER_TASK", 10)
    many = versions.drop("encounter_id").crossJoin(spark.range(100).select(F.col("id").cast("string").alias("encounter_id")))
    tasks = encounters.encounter_history(many).groupBy(F.spark_partition_id()).count()
    assert tasks.count() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_history_parts_are_not_merged_into_larger_ones(spark, versions, monkeypatch):
    monkeypatch.setattr(encounters, "LINES_PER_TASK", 100)
    lines = versions.limit(1).drop("encounter_id").crossJoin(spark.range(700).select(F.col("id").cast("string").alias("encounter_id")))
    parts = [r["count"] for r in encounters.encounter_history(lines).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 700 and max(parts) < 150


def test_sender_shares(spark, versions):
    landing = spark.createDataFrame([(1, "a"), (2, "a"), (4, "b")], "file_id bigint, sender string")
    assert [tuple(r) for r in audits.sender_data_quality(versions, landing).collect()] == [
        ("a", 3, 0.0, 0.0, 0.0, 1 / 3), ("b", 0, None, None, None, None), (None, 1, 1.0, 1.0, 1.0, 0.0)
    ]


def test_discharge_and_admission_labels(spark):
    base = {f.name: None for f in CLEAN_SCHEMA.fields}
    made = [{"discharge_disposition_id": d, "admission_type_id": a, "readmitted": r} for d, a, r in [(1, "1", "<30"), (2, "01", "NO"), (9, "12", None), (None, None, ">30")]]
    clean = spark.createDataFrame([tuple((base | {"encounter_id": i} | m)[f.name] for f in CLEAN_SCHEMA.fields) for i, m in enumerate(made)], CLEAN_SCHEMA)
    lookup = spark.createDataFrame(
        [("discharge_disposition", 1, "Home"), ("discharge_disposition", 2, "Home"), ("admission_type", 1, "Emergency"), ("admission_type", 2, "Soon")],
        "code_set string, code int, label string",
    )
    assert [tuple(r) for r in kpis.readmission_by_discharge_disposition(clean, lookup).collect()] == [(None, 2, 0, 1, 0.0, 50.0), ("Home", 2, 1, 1, 50.0, 50.0)]
    audit = audits.admission_mapping_audit(encounters.standardize_encounters(clean), lookup, {1: "Emergency", 2: "Urgent"})
    assert [tuple(r) for r in audit.collect()] == [
        (1, "Emergency", "Emergency", 2, "agrees"), (2, "Urgent", "Soon", 0, "differs"), (12, None, None, 1, "unlabelled"), (None, None, None, 1, "unlabelled")
    ]


def test_state_folder_falls_back_to_the_checkpoint_folder(spark):
    assert state_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
