"""Profiling, validation and reconciliation jobs over the raw and cleaned layers.

These turn the manual checks done before trusting a KPI run (missing shares,
ranges, repeated keys, join coverage, file counts) into Spark jobs that return
DataFrames, so they run at the same scale as the KPIs themselves.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.functions.text import (
    fold_text,
    is_decimal_text,
    is_integer_text,
    parse_decimal,
    parse_integer,
)
from wardstat.operators.lookup import code_dimension, label_codes
from wardstat.plans.encounters import CLEAN_COLUMNS, FACT_JOIN, build_cleaned, encounter_key, valid_raw_lines
from wardstat.sources.tables import RAW_TEXT_COLUMNS

MISSING_MARKER = "?"
# Raw text columns that hold numbers, profiled for parse failures and ranges.
NUMERIC_TEXT_COLUMNS = (
    "time_in_hospital",
    "admission_type_id",
    "discharge_disposition_id",
    "admission_source_id",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)


def _missing(df: DataFrame, column: str) -> F.Column:
    col = F.col(column)
    if isinstance(df.schema[column].dataType, T.StringType):
        return col.isNull() | (col == F.lit(MISSING_MARKER))
    return col.isNull()


def _rows_from_struct_array(one_row: DataFrame, structs: list[F.Column]) -> DataFrame:
    """Turn the columns of a one-row aggregate into one output row per struct."""
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _long_form(raw: DataFrame) -> DataFrame:
    """(column_name, value, missing) for every cell, values as text.

    Text form is exact: numbers map to distinct strings exactly when their values
    differ, and so do timestamps as microseconds, whatever the session's time zone.
    """

    def as_text(c: str) -> F.Column:
        stamp = isinstance(raw.schema[c].dataType, T.TimestampType)
        return (F.unix_micros(c) if stamp else F.col(c)).cast("string")

    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            as_text(c).alias("value"),
            _missing(raw, c).alias("missing"),
        )
        for c in raw.columns
    ]
    return raw.select(F.explode(F.array(*cells)).alias("kv")).select("kv.*")


def _column_order(names: list[str]) -> F.Column:
    order = F.create_map(*[x for i, c in enumerate(names) for x in (F.lit(c), F.lit(i))])
    return order[F.col("column_name")]


def _every_column(profile: DataFrame, raw: DataFrame) -> DataFrame:
    """The profile with a row for each column of `raw`, counts 0 where the table has no rows."""
    names = raw.sparkSession.createDataFrame([(c,) for c in raw.columns], "column_name string")
    counts = {c: 0 for c in profile.columns if c not in ("column_name", "missing_share")}
    return names.join(profile, "column_name", "left").fillna(counts)


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column: rows, missing (NULL, or '?' in text), share, exact distinct present values.

    Cells are unpivoted to (column, value) and counted per pair with map-side
    combining, then per column: a skewed column (one value in half the rows)
    collapses before the shuffle instead of landing in one task, and the whole
    profile is one scan and two shuffles however many columns there are.
    """
    per_value = _long_form(raw).groupBy("column_name", "value", "missing").agg(
        F.count(F.lit(1)).alias("n")
    )
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("missing"), F.col("n"))), F.lit(0)).cast("bigint").alias("missing_count"),
        F.count_if(~F.col("missing")).alias("distinct_count"),
    )
    return (
        _every_column(profile, raw).withColumn("missing_share", F.try_divide(F.col("missing_count"), F.col("row_count")))
        .select("column_name", "row_count", "missing_count", "missing_share", "distinct_count")
        .orderBy(_column_order(raw.columns))
    )


def approx_column_profile(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As `column_profile`, with a HyperLogLog++ estimate of distinct present values.

    One aggregation over the unpivoted cells grouped by column: each task keeps
    one sketch per column and only the sketches are shuffled.
    """
    profile = _long_form(raw).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("missing")).alias("missing_count"),
        F.approx_count_distinct(F.when(~F.col("missing"), F.col("value")), rsd)
        .cast("double")
        .alias("distinct_estimate"),
    )
    return (
        _every_column(profile, raw).withColumn("missing_share", F.try_divide(F.col("missing_count"), F.col("row_count")))
        .select("column_name", "row_count", "missing_count", "missing_share", "distinct_estimate")
        .orderBy(_column_order(raw.columns))
    )


def numeric_range_profile(raw: DataFrame, columns: tuple[str, ...] = NUMERIC_TEXT_COLUMNS) -> DataFrame:
    """Per numeric text column: parsed and unparsed counts, range and negatives, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        value = parse_decimal(c)
        unparsed = F.col(c).isNotNull() & (F.col(c) != F.lit(MISSING_MARKER)) & ~is_decimal_text(c)
        aggs += [
            F.count(value).alias(f"_p{i}"),
            F.count_if(unparsed).alias(f"_u{i}"),
            F.min(value).alias(f"_lo{i}"),
            F.max(value).alias(f"_hi{i}"),
            F.count_if(value < F.lit(0)).alias(f"_n{i}"),
        ]
    one = raw.agg(*aggs)
    return _rows_from_struct_array(
        one,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_p{i}").alias("parsed_count"),
                F.col(f"_u{i}").alias("unparsed_count"),
                F.col(f"_lo{i}").alias("min_value"),
                F.col(f"_hi{i}").alias("max_value"),
                F.col(f"_n{i}").alias("negative_count"),
            )
            for i, c in enumerate(columns)
        ],
    )


def duplicate_encounter_keys(raw: DataFrame) -> DataFrame:
    """Encounter id texts on more than one line, telling repeated lines from re-sent versions.

    Repeated ids are found on the id and file columns alone; whole lines are
    compared only for those ids (a semi-join, broadcast by adaptive execution
    when the repeated ids are few), so the wide all-column grouping touches a
    small share of the lines.
    """
    keyed = raw.where(F.col("encounter_id").isNotNull())
    repeated = (
        keyed.groupBy("encounter_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("file_id").alias("file_count"))
        .where(F.col("line_count") > 1)
    )
    distinct_lines = (
        keyed.join(repeated.select("encounter_id"), "encounter_id", "left_semi")
        .distinct()
        .groupBy("encounter_id")
        .agg(F.count(F.lit(1)).alias("distinct_line_count"))
    )
    return repeated.join(distinct_lines, "encounter_id").select(
        "encounter_id", "line_count", "file_count", "distinct_line_count"
    )


def duplicate_cleaned_keys(clean: DataFrame) -> DataFrame:
    """Encounter ids on more than one cleaned row."""
    return (
        clean.groupBy("encounter_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def repeat_patients(clean: DataFrame) -> DataFrame:
    """Patients with more than one cleaned row: rows and distinct encounters."""
    return (
        clean.where(F.col("patient_nbr").isNotNull())
        .groupBy("patient_nbr")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("encounter_id").alias("encounter_count"),
        )
        .where(F.col("row_count") > 1)
    )


def cleaned_snapshot_audit(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Per cleaned column, rows holding a value that none of the encounter's raw lines has.

    Equal rows of both tables are counted together first. Most cleaned rows equal a raw
    line in every column and are settled by that; only encounters with other cleaned rows
    are compared cell by cell, counted per (encounter, column, value). No row meets another,
    so an encounter that repeats often on both sides costs no more than its rows.
    """
    columns = [c for c in CLEAN_COLUMNS if c != "encounter_id"]

    def rows_of(df: DataFrame, cleaned: int) -> DataFrame:
        return df.where(F.col("encounter_id").isNotNull()).select(*CLEAN_COLUMNS, F.lit(cleaned).alias("cleaned"))

    rows = rows_of(clean, 1).union(rows_of(build_cleaned(raw), 0)).groupBy(*CLEAN_COLUMNS).agg(F.sum("cleaned").alias("n"), (F.min("cleaned") == 0).alias("landed"))
    encounter = Window.partitionBy("encounter_id")
    rows = rows.withColumns({"matched": F.bool_or("landed").over(encounter), "settled": F.bool_and("landed").over(encounter)}).where("matched")

    def cell(name: F.Column, value: F.Column) -> F.Column:
        return F.struct(name.cast("string").alias("column_name"), value.cast("string").alias("value"))

    # Rows of settled encounters are summed up under no encounter and no column.
    cells = F.when(F.col("settled"), F.array(cell(F.lit(None), F.lit(None)))).otherwise(F.array(*(cell(F.lit(c), F.col(c)) for c in columns)))
    values = (
        rows.select(F.when(~F.col("settled"), F.col("encounter_id")).alias("encounter_id"), "n", "landed", F.explode(cells).alias("cell"))
        .groupBy("encounter_id", "cell.column_name", "cell.value")
        .agg(F.sum("n").alias("n"), F.bool_or("landed").alias("landed"))
    )
    counts = values.select("column_name", F.col("n").alias("compared_rows"), F.when(F.col("landed"), 0).otherwise(F.col("n")).alias("differing_rows"))
    names = clean.sparkSession.createDataFrame([(c, 0, 0) for c in columns], "column_name string, compared_rows bigint, differing_rows bigint")
    sums = counts.union(names).groupBy("column_name").agg(F.sum("compared_rows").alias("compared_rows"), F.sum("differing_rows").alias("differing_rows"))
    settled = F.coalesce(F.sum(F.when(F.col("column_name").isNull(), F.col("compared_rows"))).over(Window.partitionBy()), F.lit(0))  # one row per column
    return (
        sums.withColumn("compared_rows", F.col("compared_rows") + settled)
        .where(F.col("column_name").isNotNull())
        .withColumn("differing_share", F.try_divide("differing_rows", "compared_rows"))
        .orderBy(_column_order(columns))
    )


def admission_join_coverage(std: DataFrame, lookup: DataFrame) -> DataFrame:
    """How many rows find an admission type label, to catch a lookup matching nothing."""
    per_code = std.groupBy("admission_type_id").agg(F.count(F.lit(1)).alias("n"))
    labelled = label_codes(
        per_code, "admission_type_id", code_dimension(lookup, "admission_type", "admission_type"), "admission_type"
    )
    totals = labelled.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("admission_type").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("matched_rows"),
        F.coalesce(F.sum(F.when(F.col("admission_type_id").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("unparsed_rows"),
    )
    return totals.select(
        "total_rows",
        "matched_rows",
        "unparsed_rows",
        (F.col("total_rows") - F.col("matched_rows")).alias("unmatched_rows"),
        F.try_divide(F.col("matched_rows"), F.col("total_rows")).alias("matched_share"),
    )


def raw_lines_per_encounter(raw: DataFrame) -> DataFrame:
    """(encounter_id, lines) over raw lines with an integer encounter id."""
    return (
        valid_raw_lines(raw)
        .select(encounter_key().alias("encounter_id"))
        .groupBy("encounter_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def raw_recovery_coverage(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """How cleaned rows matched raw lines: unmatched, multiply matched, row inflation."""
    matched = clean.select(F.col("encounter_id").cast("bigint").alias("encounter_id")).join(
        raw_lines_per_encounter(raw).hint(FACT_JOIN), "encounter_id", "left"
    )
    lines = F.coalesce(F.col("lines"), F.lit(0))
    return matched.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(lines >= 1).alias("matched_rows"),
        F.count_if(lines == 0).alias("unmatched_rows"),
        F.count_if(lines >= 2).alias("multi_matched_rows"),
        F.coalesce(F.sum(F.greatest(lines, F.lit(1))), F.lit(0)).cast("bigint").alias("enriched_rows"),
    )


def reconcile_counts(checks: list[tuple[str, DataFrame, str, DataFrame]]) -> DataFrame:
    """One row per check: does a KPI's count column add up to the rows of its source?

    Each check is (table_name, kpi, count column, one-row frame with `source_rows`).
    Both sides are reduced to one row each and stacked, then summed per name.
    """
    parts = None
    for name, kpi, count_col, source_rows in checks:
        kpi_part = kpi.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias("kpi_total"),
            F.lit(None).cast("bigint").alias("source_rows"),
        )
        source_part = source_rows.select(
            F.lit(name).alias("table_name"),
            F.lit(None).cast("bigint").alias("kpi_total"),
            F.col("source_rows").cast("bigint").alias("source_rows"),
        )
        both = kpi_part.unionByName(source_part)
        parts = both if parts is None else parts.unionByName(both)
    totals = parts.groupBy("table_name").agg(
        F.max("kpi_total").alias("kpi_total"), F.max("source_rows").alias("source_rows")
    )
    return totals.withColumn("balanced", F.col("kpi_total") == F.col("source_rows"))


def file_row_reconciliation(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Per landed file: declared records against lines and encounters in the raw layer."""
    per_file = raw.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("landed_lines"),
        F.count_if(is_integer_text("encounter_id")).alias("valid_lines"),
        F.count_distinct(encounter_key()).alias("distinct_encounters"),
    )
    joined = landing.select("file_id", "declared_rows", "purged_at").join(per_file, "file_id", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("landed_lines", "valid_lines", "distinct_encounters")}
    status = (
        F.when(F.col("purged_at").isNotNull(), F.lit("purged"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == counts["distinct_encounters"], F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "file_id",
        "declared_rows",
        counts["landed_lines"].alias("landed_lines"),
        counts["valid_lines"].alias("valid_lines"),
        counts["distinct_encounters"].alias("distinct_encounters"),
        status.alias("status"),
    ).orderBy("file_id")


def quarantine_reasons(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every raw line with the first failed check as `reason` (NULL when it passes)."""
    code = parse_integer("admission_type_id", "int")
    with_code = raw.withColumn("_code", code)
    labelled = label_codes(
        with_code, "_code", code_dimension(lookup, "admission_type", "_admission_label"), "_admission_label"
    )
    stay = F.col("time_in_hospital")
    bad_key = F.col("encounter_id").isNull() | ~is_integer_text("encounter_id")
    bad_stay = (
        stay.isNotNull()
        & (stay != F.lit(MISSING_MARKER))
        & (~is_decimal_text(stay) | (parse_decimal(stay) < F.lit(0)))
    )
    bad_code = F.col("admission_type_id").isNotNull() & F.col("_admission_label").isNull()
    reason = (
        F.when(bad_key, F.lit("bad_encounter_id"))
        .when(bad_stay, F.lit("bad_length_of_stay"))
        .when(bad_code, F.lit("unlabelled_admission_type"))
    )
    return labelled.withColumn("reason", reason).drop("_code", "_admission_label")


def quarantine_bad_raw_lines(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Failing raw lines with their first reason; repeated lines stay repeated."""
    return (
        quarantine_reasons(raw, lookup)
        .where(F.col("reason").isNotNull())
        .select("encounter_id", "file_id", "ingested_at", "reason")
    )


def specialty_variants(raw: DataFrame) -> DataFrame:
    """Department spellings that differ only in case or padding, with their line counts."""
    per_value = (
        raw.where(F.col("medical_specialty").isNotNull())
        .groupBy(F.col("medical_specialty").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("folded_value", fold_text("raw_value"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded_value"))
    return (
        per_value.withColumn("_spellings", spellings)
        .where(F.col("_spellings") >= 2)
        .select("folded_value", "raw_value", "lines")
        .orderBy("folded_value", "raw_value")
    )


def labelled_encounters(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cleaned rows with labels for their admission type, disposition and source codes."""
    df = clean.select(
        F.col("encounter_id").cast("bigint").alias("encounter_id"),
        parse_integer(F.col("admission_type_id").cast("string"), "int").alias("admission_type_id"),
        F.col("discharge_disposition_id").cast("int").alias("discharge_disposition_id"),
        F.col("admission_source_id").cast("int").alias("admission_source_id"),
    )
    for code_col, code_set in (
        ("admission_type_id", "admission_type"),
        ("discharge_disposition_id", "discharge_disposition"),
        ("admission_source_id", "admission_source"),
    ):
        df = label_codes(df, code_col, code_dimension(lookup, code_set, code_set), code_set)
    return df.select(
        "encounter_id",
        "admission_type_id",
        "admission_type",
        "discharge_disposition_id",
        "discharge_disposition",
        "admission_source_id",
        "admission_source",
    )


def faults_per_file(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """(file_id, n, one count per fault): lines per file, and those that lack a department or a readable stay, or were truncated or merged."""
    tail = RAW_TEXT_COLUMNS[RAW_TEXT_COLUMNS.index("time_in_hospital") : RAW_TEXT_COLUMNS.index("readmitted") + 1]
    faults = {
        "missing_specialty": F.col("medical_specialty").isNull() | (F.col("medical_specialty") == "?"),
        "unparsed_stay": parse_decimal("time_in_hospital").isNull(),
        "truncated": reduce(and_, [F.col(c).isNull() for c in ("encounter_id", *tail)]),
        "merged": F.col("medical_specialty").contains(","),
    }
    counts = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(fault).alias(name) for name, fault in faults.items()])
    return counts, list(faults)


def sender_data_quality(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Per sending site: lines, and the shares that lack a department or a readable stay, or were truncated or merged.

    Lines are counted per file before senders are joined. Senders without lines
    have NULL shares; lines of unknown files form a row with a NULL sender.
    """
    per_file, faults = faults_per_file(raw)
    per_sender = landing.select("file_id", "sender").join(per_file, "file_id", "full").groupBy("sender").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("lines"), *[F.sum(name).alias(name) for name in faults]
    )
    shares = [F.try_divide(F.col(name), F.col("lines")).alias(f"{name}_share") for name in faults]
    return per_sender.select("sender", "lines", *shares).orderBy(F.asc_nulls_last("sender"))


def sender_change_points(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Per sending site and kind of fault: the run of consecutive files that holds most faulty lines beyond the site's own average.

    A file's excess is scaled by the sender's lines, so sums stay whole numbers and
    ties are exact. With running sums, the best run that ends at a file starts right
    after the lowest sum before it: one pass over a sender's files finds the best of all.
    """
    counts, faults = faults_per_file(raw)
    files = landing.select("file_id", "sender", "landed_at").join(counts, "file_id")
    measures = F.array(*(F.struct(F.lit(f"{name}_share").alias("measure"), F.col(name).alias("faulty")) for name in faults))
    rows = files.select("sender", "landed_at", "file_id", "n", F.explode(measures).alias("m")).select("sender", "landed_at", "file_id", "n", "m.*")
    group = Window.partitionBy("sender", "measure")
    in_order = group.orderBy("landed_at", "file_id")
    exact = "decimal(38,0)"
    rows = rows.withColumns({"lines": F.sum("n").over(group), "all_faulty": F.sum("faulty").over(group), "nth": F.row_number().over(in_order)})
    excess = F.col("faulty").cast("decimal(19,0)") * F.col("lines").cast("decimal(19,0)") - F.col("n").cast("decimal(19,0)") * F.col("all_faulty").cast("decimal(19,0)")
    upto = {"sum": F.sum(excess.cast(exact)).over(in_order), "sum_n": F.sum("n").over(in_order), "sum_faulty": F.sum("faulty").over(in_order)}
    rows = rows.withColumns({k: v.cast(exact) if k == "sum" else v for k, v in upto.items()})
    # What stands before each file, were it the first of the run.
    before = F.struct(
        F.coalesce(F.lag("sum").over(in_order), F.lit(0).cast(exact)).alias("sum"),
        "nth",
        F.coalesce(F.lag("sum_n").over(in_order), F.lit(0)).alias("n"),
        F.coalesce(F.lag("sum_faulty").over(in_order), F.lit(0)).alias("faulty"),
        F.col("landed_at").alias("since"),
    )
    rows = rows.withColumn("before", before).withColumn("start", F.min("before").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    run = F.struct(
        (F.col("sum") - F.col("start.sum")).alias("excess"),
        (-F.col("start.nth")).alias("start"),
        (-F.col("nth")).alias("end"),
        F.col("start.since").alias("since"),
        F.col("landed_at").alias("until"),
        (F.col("sum_n") - F.col("start.n")).alias("n"),
        (F.col("sum_faulty") - F.col("start.faulty")).alias("faulty"),
    )
    best = rows.groupBy("sender", "measure").agg(F.max(run).alias("run"), F.first("lines").alias("lines"), F.first("all_faulty").alias("all_faulty"))
    found = F.col("run.excess") > 0
    return best.select(
        "sender",
        "measure",
        F.when(found, F.col("run.since")).alias("worse_from"),
        F.when(found, F.col("run.until")).alias("worse_until"),
        F.when(found, F.col("run.excess").cast("double") / F.col("lines")).otherwise(0.0).alias("excess_lines"),
        F.when(found, F.col("run.faulty") / F.col("run.n")).alias("stretch_share"),
        F.when(found, F.try_divide(F.col("all_faulty") - F.col("run.faulty"), F.col("lines") - F.col("run.n"))).alias("other_share"),
    ).orderBy("sender", "measure")


#: Admission labels as the KPI job names them.
ADMISSION_LABELS = {
    1: "Emergency", 2: "Urgent", 3: "Elective", 4: "Newborn",
    5: "Trauma Center", 6: "Not Available", 7: "Not Mapped", 8: "Unknown",
}


def admission_mapping_audit(std: DataFrame, lookup: DataFrame, job_labels: dict[int, str] | None = None) -> DataFrame:
    """Compare the job's admission labels with the lookup table for every code that either has or that occurs."""
    labels = std.sparkSession.createDataFrame(list((ADMISSION_LABELS if job_labels is None else job_labels).items()), "code int, job_label string")
    known = lookup.where(F.col("code_set") == "admission_type").select("code", F.col("label").alias("lookup_label"))
    visits = std.groupBy(F.col("admission_type_id").alias("visited")).agg(F.count(F.lit(1)).alias("n"))
    joined = labels.join(known, "code", "full").join(visits, F.col("code") == F.col("visited"), "full")
    same = F.col("job_label").eqNullSafe(F.col("lookup_label"))
    status = F.when(F.coalesce("job_label", "lookup_label").isNull(), "unlabelled").when(same, "agrees").otherwise("differs")
    return joined.select(
        F.coalesce("code", "visited").alias("admission_type_id"), "job_label", "lookup_label", F.coalesce("n", F.lit(0)).alias("total_visits"), status.alias("status")
    ).orderBy(F.asc_nulls_last("admission_type_id"))
