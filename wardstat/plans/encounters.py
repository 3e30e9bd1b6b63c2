"""Row-level encounter layers: typed raw, cleaned, standardized, enriched, latest versions.

Two cleaning dialects meet here. The cleaned layer keeps missing markers and
padding ('?', ' 3', '01'); the KPI jobs standardize department, stay and
admission code when they read it. Raw lines are matched back to cleaned rows by
encounter id to recover the age band and insulin status the cleaned layer lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.text import (
    fill_missing,
    is_integer_text,
    parse_decimal,
    parse_integer,
    standardize_text,
    trim_spaces,
)
from wardstat.operators.versions import pick_versions
from wardstat.sources.tables import CLEAN_SCHEMA, RAW_TEXT_COLUMNS

# Raw columns parsed to integers in the typed views, with their target type.
BIGINT_COLUMNS = ("encounter_id", "patient_nbr")
CODE_COLUMNS = ("admission_type_id", "discharge_disposition_id", "admission_source_id")
COUNT_COLUMNS = (
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)
STANDARDIZED_COLUMNS = (
    "encounter_id",
    "patient_nbr",
    "medical_specialty",
    "time_in_hospital",
    "admission_type_id",
    "readmitted",
)
# Join strategy for joins between two fact-sized sides (cleaned rows and raw
# lines keyed by encounter): a sort-merge join, which spills instead of failing
# and whose skewed partitions adaptive execution can split. A per-encounter
# aggregate can look small to the size estimate and be broadcast, which stops
# working once it is fact-sized.
FACT_JOIN = "merge"
# Load columns every raw line carries besides its text fields.
LOAD_COLUMNS = ("file_id", "ingested_at")


def encounter_key() -> F.Column:
    """The raw line's encounter id as a bigint; NULL for headers, truncated and junk ids."""
    return parse_integer("encounter_id", "bigint")


def valid_raw_lines(raw: DataFrame) -> DataFrame:
    """Raw lines whose encounter_id is integer text, ignoring surrounding spaces."""
    return raw.where(is_integer_text("encounter_id"))


def typed_raw_encounters(raw: DataFrame) -> DataFrame:
    """Every raw line, numeric text parsed to typed columns; unparseable values are NULL."""
    exprs = []
    for c in RAW_TEXT_COLUMNS:
        if c in BIGINT_COLUMNS:
            exprs.append(parse_integer(c, "bigint").alias(c))
        elif c in CODE_COLUMNS or c in COUNT_COLUMNS or c == "number_diagnoses":
            exprs.append(parse_integer(c, "int").alias(c))
        elif c == "time_in_hospital":
            exprs.append(parse_decimal(c).alias(c))
        else:
            exprs.append(F.col(c))
    return raw.select(*exprs, *LOAD_COLUMNS)


def cleaned_columns(raw: DataFrame) -> list[F.Column]:
    """The 15 cleaned-layer columns of a raw line, in stored order.

    Keys, disposition/source codes and counts are parsed; admission code, stay,
    department, gender and outcome are kept as text, markers and padding included.
    """
    exprs = []
    for field in CLEAN_SCHEMA.fields:
        c = field.name
        if c in BIGINT_COLUMNS:
            exprs.append(parse_integer(c, "bigint").alias(c))
        elif field.dataType.typeName() == "integer":
            exprs.append(parse_integer(c, "int").alias(c))
        else:
            exprs.append(F.col(c))
    return exprs


def build_cleaned(raw: DataFrame) -> DataFrame:
    """Raw lines to the cleaned layer: valid keys only, every version and repeat kept."""
    return valid_raw_lines(raw).select(*cleaned_columns(raw))


def standardize_encounters(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Department, stay and admission code standardized as the KPI jobs read them.

    medical_specialty: NULL or exactly '?' -> 'Unknown', else space-trimmed.
    time_in_hospital: decimal text -> double, else NULL.
    admission_type_id: integer text -> int ('01' -> 1), else NULL ('1.0' too).
    Columns in `keep` stay as they are.
    """
    return clean.select(
        F.col("encounter_id").cast("bigint").alias("encounter_id"),
        F.col("patient_nbr").cast("bigint").alias("patient_nbr"),
        standardize_text("medical_specialty").alias("medical_specialty"),
        parse_decimal(F.col("time_in_hospital").cast("string")).alias("time_in_hospital"),
        parse_integer(F.col("admission_type_id").cast("string"), "int").alias("admission_type_id"),
        F.col("readmitted"),
        *keep,
    )


def recovered_attributes(raw: DataFrame) -> DataFrame:
    """(encounter_id, age, insulin) of every raw line with an integer encounter id."""
    return valid_raw_lines(raw).select(
        encounter_key().alias("encounter_id"),
        trim_spaces("age").alias("age"),
        fill_missing("insulin").alias("insulin"),
    )


def enriched_encounters(standardized: DataFrame, raw: DataFrame) -> DataFrame:
    """Standardized rows left-joined to every raw line of the same encounter id.

    A row with k matching lines appears k times, one with none appears once with
    a NULL age and insulin 'Unknown'. Nothing is deduplicated. Both sides are
    fact-sized, so this is a shuffle join on encounter_id.
    """
    recovered = recovered_attributes(raw).hint(FACT_JOIN)
    return standardized.join(recovered, "encounter_id", "left").select(
        *STANDARDIZED_COLUMNS,
        F.col("age"),
        F.coalesce(F.col("insulin"), F.lit("Unknown")).alias("insulin"),
    )


def enriched_weights(
    standardized: DataFrame, raw: DataFrame, attributes: tuple[str, ...] = ("age", "insulin"), keep: Sequence[str] = ()
) -> DataFrame:
    """The enriched rows in counted form: one row per standardized row and
    distinct recovered `attributes` among its matching lines, with `weight` =
    how many enriched rows it stands for.

    Raw lines are aggregated by (encounter_id, *attributes) before the join, so
    an encounter repeated many times in raw costs one row, not a fan-out; every
    aggregate over enriched rows is a weighted aggregate over this frame.
    Attributes left out come back NULL; asking only for what a measure groups
    by keeps the aggregate small (with none, it is partitioned on encounter_id
    exactly as the join needs).
    """
    keys = ["encounter_id", *attributes]
    recovered = recovered_attributes(raw).groupBy(*keys).agg(F.count(F.lit(1)).alias("lines")).hint(FACT_JOIN)
    insulin = F.coalesce(F.col("insulin"), F.lit("Unknown")) if "insulin" in attributes else F.lit(None).cast("string")
    age = F.col("age") if "age" in attributes else F.lit(None).cast("string")
    return standardized.join(recovered, "encounter_id", "left").select(
        *STANDARDIZED_COLUMNS,
        age.alias("age"),
        insulin.alias("insulin"),
        F.coalesce(F.col("lines"), F.lit(1)).cast("bigint").alias("weight"),
        *keep,
    )


def latest_encounter_versions(raw: DataFrame) -> DataFrame:
    """The current version of every raw encounter, typed like the cleaned layer.

    Latest ingested_at wins, ties to the larger file_id; `versions` is the number
    of distinct files the encounter arrived in.
    """
    valid = valid_raw_lines(raw).select(
        *cleaned_columns(raw), F.col("file_id"), F.col("ingested_at")
    )
    value_cols = [c for c in CLEAN_COLUMNS if c != "encounter_id"]
    picked = pick_versions(
        valid,
        "encounter_id",
        order=("ingested_at", "file_id"),
        values=value_cols,
        latest="v",
        distinct_count=("file_id", "versions"),
    )
    return picked.select(
        "encounter_id",
        *[F.col(f"v.{c}").alias(c) for c in value_cols],
        F.col("v.file_id").alias("file_id"),
        F.col("v.ingested_at").alias("ingested_at"),
        F.col("versions"),
    )


def resend_changes(raw: DataFrame) -> DataFrame:
    """First and latest outcome and stay of each encounter re-sent in another file."""
    valid = valid_raw_lines(raw).select(
        encounter_key().alias("encounter_id"),
        "ingested_at",
        "file_id",
        "readmitted",
        "time_in_hospital",
    )
    picked = pick_versions(
        valid,
        "encounter_id",
        order=("ingested_at", "file_id"),
        values=("readmitted", "time_in_hospital"),
        latest="last",
        first="first",
        distinct_count=("file_id", "files"),
    )
    return picked.where(F.col("files") >= 2).select(
        "encounter_id",
        F.col("first.readmitted").alias("first_readmitted"),
        F.col("last.readmitted").alias("latest_readmitted"),
        F.col("first.time_in_hospital").alias("first_time_in_hospital"),
        F.col("last.time_in_hospital").alias("latest_time_in_hospital"),
        (~F.col("first.readmitted").eqNullSafe(F.col("last.readmitted"))).alias("outcome_changed"),
    )


#: Sorting this many lines takes a task some 150 MB.
LINES_PER_TASK = 400_000


def encounter_history(raw: DataFrame) -> DataFrame:
    """Every version of each encounter with the period it was in force: until the encounter's next later ingest time.

    Lines are shuffled once, by encounter, for both steps. There are more tasks the more
    lines there are, so that none has to sort more than about `LINES_PER_TASK`. Their number
    is always given: without it, adaptive execution merges parts by their compressed size.
    """
    tasks = max(raw.count() // LINES_PER_TASK + 1, raw.sparkSession.sparkContext.defaultParallelism)
    valid = valid_raw_lines(raw).select(*cleaned_columns(raw), "file_id", "ingested_at").repartition(tasks, "encounter_id")
    values = [c for c in CLEAN_COLUMNS if c != "encounter_id"]
    versions = valid.groupBy("encounter_id", "ingested_at").agg(F.max(F.struct("file_id", *values)).alias("v"))
    following = F.lead("ingested_at").over(Window.partitionBy("encounter_id").orderBy("ingested_at"))
    return versions.select(
        "encounter_id", *[F.col(f"v.{c}").alias(c) for c in values], F.col("v.file_id").alias("file_id"),
        F.col("ingested_at").alias("valid_from"), following.alias("valid_to"),
    )
