"""Declared schemas and readers for the encounter tables.

Tables live as Parquet under a root folder, one `<name>.parquet` path each (a
file or a folder of part files). Readers always pass the declared schema, so no
read triggers schema inference, and column pruning and filter pushdown reach the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw extract columns in file order; every source field is text.
RAW_TEXT_COLUMNS = (
    "encounter_id",
    "patient_nbr",
    "race",
    "gender",
    "age",
    "weight",
    "admission_type_id",
    "discharge_disposition_id",
    "admission_source_id",
    "time_in_hospital",
    "payer_code",
    "medical_specialty",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "diag_1",
    "diag_2",
    "diag_3",
    "number_diagnoses",
    "max_glu_serum",
    "A1Cresult",
    "metformin",
    "glipizide",
    "glyburide",
    "pioglitazone",
    "rosiglitazone",
    "insulin",
    "change",
    "diabetesMed",
    "readmitted",
)

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [
        T.StructField("file_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Cleaned layer: the 15 columns kept from the raw extract, in stored order.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("encounter_id", T.LongType()),
        T.StructField("patient_nbr", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("admission_type_id", T.StringType()),
        T.StructField("discharge_disposition_id", T.IntegerType()),
        T.StructField("admission_source_id", T.IntegerType()),
        T.StructField("time_in_hospital", T.StringType()),
        T.StructField("medical_specialty", T.StringType()),
        T.StructField("num_lab_procedures", T.IntegerType()),
        T.StructField("num_procedures", T.IntegerType()),
        T.StructField("num_medications", T.IntegerType()),
        T.StructField("number_outpatient", T.IntegerType()),
        T.StructField("number_emergency", T.IntegerType()),
        T.StructField("number_inpatient", T.IntegerType()),
        T.StructField("readmitted", T.StringType()),
    ]
)

LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("file_kind", T.StringType()),
        T.StructField("extract_from", T.TimestampType()),
        T.StructField("extract_to", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("purged_at", T.TimestampType()),
    ]
)

CODE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("code_set", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)

SCHEMAS = {
    "encounter_raw": RAW_SCHEMA,
    "encounter_clean": CLEAN_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    "code_lookup": CODE_LOOKUP_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read `<root>/<name>.parquet` with its declared schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class EncounterTables:
    """Lazy handles on the four encounter tables under one root folder."""

    spark: SparkSession
    root: str

    def raw(self) -> DataFrame:
        return read_table(self.spark, self.root, "encounter_raw")

    def clean(self) -> DataFrame:
        return read_table(self.spark, self.root, "encounter_clean")

    def landing_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "landing_files")

    def code_lookup(self) -> DataFrame:
        return read_table(self.spark, self.root, "code_lookup")


def catalog_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """A registered table by its database-qualified name, e.g. 'cleaned.encounter_cleaned'."""
    return spark.table(qualified_name)


def inline_dimension(
    spark: SparkSession, mapping: dict[int, str], key: str = "code", label: str = "label"
) -> DataFrame:
    """A small lookup table from literal (code, label) pairs, with an explicit schema."""
    schema = T.StructType([T.StructField(key, T.IntegerType(), False), T.StructField(label, T.StringType())])
    return spark.createDataFrame(sorted(mapping.items()), schema)
