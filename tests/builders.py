"""Small hand-built cleaned and raw rows for edge-case tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardstat.sources.tables import CLEAN_SCHEMA, CODE_LOOKUP_SCHEMA, RAW_SCHEMA

ADMISSION_LABELS = [
    (1, "Emergency"),
    (2, "Urgent"),
    (3, "Elective"),
    (4, "Newborn"),
    (5, "Trauma Center"),
    (6, "Not Available"),
    (7, "Not Mapped"),
    (8, "Unknown"),
]

BASE_TIME = dt.datetime(2026, 1, 1, 12, 0, 0)


def clean_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Cleaned-layer rows; unspecified fields get plain defaults."""
    defaults = {
        "encounter_id": None,
        "patient_nbr": 1,
        "gender": "Female",
        "admission_type_id": "1",
        "discharge_disposition_id": 1,
        "admission_source_id": 7,
        "time_in_hospital": "3",
        "medical_specialty": "Cardiology",
        "num_lab_procedures": 40,
        "num_procedures": 1,
        "num_medications": 10,
        "number_outpatient": 0,
        "number_emergency": 0,
        "number_inpatient": 0,
        "readmitted": "NO",
    }
    data = []
    for i, r in enumerate(rows):
        full = {**defaults, "encounter_id": 1000 + i, **r}
        data.append(tuple(full[f.name] for f in CLEAN_SCHEMA.fields))
    return spark.createDataFrame(data, CLEAN_SCHEMA)


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw extract lines; every text field defaults to a plausible value."""
    defaults = {f.name: None for f in RAW_SCHEMA.fields}
    defaults.update(
        {
            "patient_nbr": "1",
            "race": "Caucasian",
            "gender": "Female",
            "age": "[50-60)",
            "weight": "?",
            "admission_type_id": "1",
            "discharge_disposition_id": "1",
            "admission_source_id": "7",
            "time_in_hospital": "3",
            "payer_code": "?",
            "medical_specialty": "Cardiology",
            "num_lab_procedures": "40",
            "num_procedures": "1",
            "num_medications": "10",
            "number_outpatient": "0",
            "number_emergency": "0",
            "number_inpatient": "0",
            "diag_1": "428",
            "diag_2": "250.83",
            "diag_3": "V45",
            "number_diagnoses": "9",
            "max_glu_serum": "None",
            "A1Cresult": "None",
            "metformin": "No",
            "glipizide": "No",
            "glyburide": "No",
            "pioglitazone": "No",
            "rosiglitazone": "No",
            "insulin": "No",
            "change": "No",
            "diabetesMed": "Yes",
            "readmitted": "NO",
            "file_id": 1,
            "ingested_at": BASE_TIME,
        }
    )
    data = []
    for i, r in enumerate(rows):
        full = {**defaults, "encounter_id": str(1000 + i), **r}
        data.append(tuple(full[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(data, RAW_SCHEMA)


def admission_lookup(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("admission_type", c, lbl) for c, lbl in ADMISSION_LABELS], CODE_LOOKUP_SCHEMA)
