"""The queries restated in plain SQL for DuckDB, as an independent check.

Each constant is a complete statement over views named after the tables
(`encounter_raw`, `encounter_clean`, `landing_files`, `code_lookup`). The tests
run them in DuckDB and compare the rows with the Spark results. Shared steps are
written once as CTE text and composed below.

Dialect notes: DuckDB's trim also strips no-break spaces, so `trim(x, ' ')` is
used; half-up rounding goes through the double's shortest decimal text; counts
use FILTER so that an empty group counts 0; divisors go through NULLIF.
"""

from __future__ import annotations

INTEGER_RE = r"^ *[+-]?[0-9]+ *$"
DECIMAL_RE = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"


def half_up(expr: str, places: int) -> str:
    """Half-up rounding of a double from its shortest decimal text, as a double."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


def pct(count: str, total: str) -> str:
    return half_up(f"CAST({count} AS DOUBLE) / NULLIF({total}, 0) * 100", 1)


def int_text(col: str, type_name: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_matches({col}, '{INTEGER_RE}') THEN TRY_CAST(trim({col}, ' ') AS {type_name}) END"


def dec_text(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{DECIMAL_RE}') THEN TRY_CAST(trim({col}, ' ') AS DOUBLE) END"


R30 = "readmitted = '<30'"
ANY = "readmitted IS NOT NULL AND readmitted <> 'NO'"

STANDARDIZED = f"""
SELECT CAST(encounter_id AS BIGINT) AS encounter_id,
       CAST(patient_nbr AS BIGINT) AS patient_nbr,
       CASE WHEN medical_specialty IS NULL OR medical_specialty = '?' THEN 'Unknown'
            ELSE trim(medical_specialty, ' ') END AS medical_specialty,
       {dec_text('time_in_hospital')} AS time_in_hospital,
       {int_text('admission_type_id')} AS admission_type_id,
       readmitted
FROM encounter_clean
"""

RECOVERED = f"""
SELECT {int_text('encounter_id', 'BIGINT')} AS encounter_id,
       trim(age, ' ') AS age,
       coalesce(trim(insulin, ' '), 'Unknown') AS insulin
FROM encounter_raw
WHERE regexp_matches(encounter_id, '{INTEGER_RE}')
"""

ENRICHED = f"""
SELECT s.encounter_id, s.patient_nbr, s.medical_specialty, s.time_in_hospital,
       s.admission_type_id, s.readmitted, r.age, coalesce(r.insulin, 'Unknown') AS insulin
FROM ({STANDARDIZED}) s LEFT JOIN ({RECOVERED}) r ON s.encounter_id = r.encounter_id
"""

ADMISSION_DIM = """
SELECT DISTINCT code, label FROM code_lookup WHERE code_set = 'admission_type'
"""

STANDARDIZED_ENCOUNTERS_SQL = STANDARDIZED
ENRICHED_ENCOUNTERS_SQL = ENRICHED

AVG_LENGTH_OF_STAY_BY_DEPARTMENT_SQL = f"""
SELECT medical_specialty,
       {half_up('avg(time_in_hospital)', 2)} AS avg_length_of_stay_days,
       count(*) AS total_visits
FROM ({STANDARDIZED}) GROUP BY medical_specialty
"""

PATIENT_VOLUME_BY_ADMISSION_TYPE_SQL = f"""
WITH labelled AS (
  SELECT d.label AS admission_type, count(*) AS total_visits
  FROM ({STANDARDIZED}) s LEFT JOIN ({ADMISSION_DIM}) d ON s.admission_type_id = d.code
  GROUP BY d.label)
SELECT CASE WHEN total_visits < 500 THEN 'Other' ELSE admission_type END AS admission_type_bucketed,
       CAST(sum(total_visits) AS BIGINT) AS total_visits
FROM labelled GROUP BY 1
"""

READMISSION_BY_DEPARTMENT_SQL = f"""
WITH dept AS (
  SELECT medical_specialty, count(*) AS total_visits, avg(time_in_hospital) AS mean_stay,
         count(*) FILTER (WHERE {R30}) AS r30, count(*) FILTER (WHERE {ANY}) AS anyr
  FROM ({ENRICHED}) WHERE medical_specialty <> 'Unknown'
  GROUP BY medical_specialty HAVING count(*) >= 200),
rated AS (
  SELECT medical_specialty, total_visits, {half_up('mean_stay', 2)} AS avg_los_days,
         r30 AS readmit_30_day_count, anyr AS any_readmit_count,
         {pct('r30', 'total_visits')} AS readmit_30_day_rate_pct,
         {pct('anyr', 'total_visits')} AS any_readmit_rate_pct
  FROM dept),
b AS (SELECT min(avg_los_days) AS lmin, max(avg_los_days) AS lmax,
             min(readmit_30_day_rate_pct) AS rmin, max(readmit_30_day_rate_pct) AS rmax FROM rated)
SELECT medical_specialty, total_visits, avg_los_days, readmit_30_day_count, any_readmit_count,
       readmit_30_day_rate_pct, any_readmit_rate_pct,
       {half_up("(1 - ((avg_los_days - lmin) / NULLIF(lmax - lmin, 0) * 0.5 + (readmit_30_day_rate_pct - rmin) / NULLIF(rmax - rmin, 0) * 0.5)) * 100", 1)} AS efficiency_score
FROM rated CROSS JOIN b
"""

READMISSION_RISK_PROFILE_SQL = f"""
SELECT age, insulin, count(*) AS total_patients,
       count(*) FILTER (WHERE {R30}) AS readmit_30_day_count,
       count(*) FILTER (WHERE {ANY}) AS any_readmit_count,
       {pct("count(*) FILTER (WHERE " + R30 + ")", "count(*)")} AS readmit_30_day_rate_pct,
       {pct("count(*) FILTER (WHERE " + ANY + ")", "count(*)")} AS any_readmit_rate_pct
FROM ({ENRICHED}) GROUP BY age, insulin HAVING count(*) >= 30
"""

READMISSION_BY_AGE_SQL = f"""
SELECT age, count(*) AS total_patients,
       count(*) FILTER (WHERE {R30}) AS readmit_30_day_count,
       {pct("count(*) FILTER (WHERE " + R30 + ")", "count(*)")} AS readmit_30_day_rate_pct
FROM ({ENRICHED}) GROUP BY age
"""

READMISSION_BY_INSULIN_SQL = f"""
SELECT insulin, count(*) AS total_patients,
       count(*) FILTER (WHERE {R30}) AS readmit_30_day_count,
       {pct("count(*) FILTER (WHERE " + R30 + ")", "count(*)")} AS readmit_30_day_rate_pct
FROM ({ENRICHED}) GROUP BY insulin
"""

EFFICIENCY_SCORE_BOUNDS_SQL = f"""
SELECT min(avg_los_days) AS los_min, max(avg_los_days) AS los_max,
       min(readmit_30_day_rate_pct) AS rate_min, max(readmit_30_day_rate_pct) AS rate_max,
       count(*) AS qualifying_departments
FROM ({READMISSION_BY_DEPARTMENT_SQL})
"""

READMISSION_ROLLUP_BY_AGE_SQL = f"""
SELECT age, CAST(sum(total_patients) AS BIGINT) AS total_patients,
       CAST(sum(readmit_30_day_count) AS BIGINT) AS readmit_30_day_count,
       {pct('sum(readmit_30_day_count)', 'sum(total_patients)')} AS readmit_30_day_rate_pct
FROM ({READMISSION_RISK_PROFILE_SQL}) GROUP BY age
"""

OVERALL_READMISSION_RATE_SQL = f"""
SELECT count(*) AS total_visits, {half_up('avg(time_in_hospital)', 2)} AS avg_los_days,
       count(*) FILTER (WHERE {R30}) AS readmit_30_day_count,
       count(*) FILTER (WHERE {ANY}) AS any_readmit_count,
       {pct("count(*) FILTER (WHERE " + R30 + ")", "count(*)")} AS readmit_30_day_rate_pct,
       {pct("count(*) FILTER (WHERE " + ANY + ")", "count(*)")} AS any_readmit_rate_pct
FROM ({STANDARDIZED})
"""

VISITS_BY_DEPARTMENT_SQL = f"SELECT medical_specialty, total_visits FROM ({AVG_LENGTH_OF_STAY_BY_DEPARTMENT_SQL})"
STAY_BY_DEPARTMENT_SQL = (
    f"SELECT medical_specialty, avg_length_of_stay_days FROM ({AVG_LENGTH_OF_STAY_BY_DEPARTMENT_SQL})"
)
ADMISSION_MIX_SQL = f"SELECT admission_type_bucketed, total_visits FROM ({PATIENT_VOLUME_BY_ADMISSION_TYPE_SQL})"
EFFICIENCY_SCATTER_SQL = f"""
SELECT medical_specialty, avg_los_days, readmit_30_day_rate_pct, total_visits
FROM ({READMISSION_BY_DEPARTMENT_SQL})
"""
RATE_BY_AGE_SQL = f"SELECT age, readmit_30_day_rate_pct FROM ({READMISSION_BY_AGE_SQL})"

DEPARTMENT_SCORECARD_SQL = f"""
SELECT a.medical_specialty, a.total_visits, a.avg_length_of_stay_days,
       d.readmit_30_day_rate_pct, d.any_readmit_rate_pct, d.efficiency_score
FROM ({AVG_LENGTH_OF_STAY_BY_DEPARTMENT_SQL}) a
LEFT JOIN ({READMISSION_BY_DEPARTMENT_SQL}) d ON a.medical_specialty = d.medical_specialty
"""

AGE_RANKING_SQL = READMISSION_BY_AGE_SQL

READMISSION_BY_ADMISSION_TYPE_SQL = f"""
SELECT d.label AS admission_type, count(*) AS total_visits,
       count(*) FILTER (WHERE {R30}) AS readmit_30_day_count,
       count(*) FILTER (WHERE {ANY}) AS any_readmit_count,
       {pct("count(*) FILTER (WHERE " + R30 + ")", "count(*)")} AS readmit_30_day_rate_pct,
       {pct("count(*) FILTER (WHERE " + ANY + ")", "count(*)")} AS any_readmit_rate_pct
FROM ({STANDARDIZED}) s LEFT JOIN ({ADMISSION_DIM}) d ON s.admission_type_id = d.code
GROUP BY d.label
"""

DISTINCT_PATIENTS_BY_DEPARTMENT_SQL = f"""
SELECT medical_specialty, count(*) AS total_visits, count(DISTINCT patient_nbr) AS distinct_patients,
       CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT patient_nbr), 0) AS visits_per_patient
FROM ({STANDARDIZED}) GROUP BY medical_specialty
"""

LOS_DISTRIBUTION_BY_DEPARTMENT_SQL = f"""
WITH pairs AS (
  SELECT medical_specialty, time_in_hospital, count(*) AS visits
  FROM ({STANDARDIZED}) GROUP BY medical_specialty, time_in_hospital)
SELECT medical_specialty, time_in_hospital, visits,
       {pct('visits', 'sum(visits) OVER (PARTITION BY medical_specialty)')} AS share_pct
FROM pairs
"""

MEDIAN_LENGTH_OF_STAY_BY_DEPARTMENT_SQL = f"""
WITH stays AS (SELECT medical_specialty, time_in_hospital FROM ({STANDARDIZED}) WHERE time_in_hospital IS NOT NULL)
SELECT medical_specialty, count(*) AS stay_count,
       quantile_disc(time_in_hospital, 0.5) AS median_stay_days
FROM stays GROUP BY medical_specialty
"""

# Raw layer views

RAW_TEXT_COLUMNS = (
    "encounter_id patient_nbr race gender age weight admission_type_id discharge_disposition_id "
    "admission_source_id time_in_hospital payer_code medical_specialty num_lab_procedures num_procedures "
    "num_medications number_outpatient number_emergency number_inpatient diag_1 diag_2 diag_3 "
    "number_diagnoses max_glu_serum A1Cresult metformin glipizide glyburide pioglitazone rosiglitazone "
    "insulin change diabetesMed readmitted"
).split()
_BIGINT_COLS = ("encounter_id", "patient_nbr")
_INT_COLS = (
    "admission_type_id discharge_disposition_id admission_source_id num_lab_procedures num_procedures "
    "num_medications number_outpatient number_emergency number_inpatient number_diagnoses"
).split()


def _typed(col: str) -> str:
    if col in _BIGINT_COLS:
        return f"{int_text(col, 'BIGINT')} AS {col}"
    if col in _INT_COLS:
        return f"{int_text(col)} AS {col}"
    if col == "time_in_hospital":
        return f"{dec_text(col)} AS {col}"
    return f'"{col}"'


TYPED_RAW_ENCOUNTERS_SQL = (
    "SELECT " + ", ".join(_typed(c) for c in RAW_TEXT_COLUMNS) + ", file_id, ingested_at FROM encounter_raw"
)

CLEANED_SELECT = f"""
{int_text('encounter_id', 'BIGINT')} AS encounter_id, {int_text('patient_nbr', 'BIGINT')} AS patient_nbr,
gender, admission_type_id,
{int_text('discharge_disposition_id')} AS discharge_disposition_id,
{int_text('admission_source_id')} AS admission_source_id,
time_in_hospital, medical_specialty,
{int_text('num_lab_procedures')} AS num_lab_procedures, {int_text('num_procedures')} AS num_procedures,
{int_text('num_medications')} AS num_medications, {int_text('number_outpatient')} AS number_outpatient,
{int_text('number_emergency')} AS number_emergency, {int_text('number_inpatient')} AS number_inpatient,
readmitted
"""

VALID_RAW = f"SELECT * FROM encounter_raw WHERE regexp_matches(encounter_id, '{INTEGER_RE}')"

BUILD_CLEANED_LAYER_ROWS_SQL = f"SELECT {CLEANED_SELECT} FROM ({VALID_RAW})"

CLEAN_COLUMN_LIST = (
    "encounter_id, patient_nbr, gender, admission_type_id, discharge_disposition_id, admission_source_id, "
    "time_in_hospital, medical_specialty, num_lab_procedures, num_procedures, num_medications, "
    "number_outpatient, number_emergency, number_inpatient, readmitted"
)

# Lines of one encounter with equal ingested_at and file_id but different fields:
# the greatest version wins, comparing fields in stored order with NULL lowest.
LATEST_TIE_BREAK = ", ".join(
    f"{c} DESC NULLS LAST" for c in CLEAN_COLUMN_LIST.split(", ") if c != "encounter_id"
)

LATEST_ENCOUNTER_VERSIONS_SQL = f"""
WITH lines AS (SELECT {CLEANED_SELECT}, file_id, ingested_at FROM ({VALID_RAW})),
ranked AS (
  SELECT *, count(DISTINCT file_id) OVER (PARTITION BY encounter_id) AS versions,
         row_number() OVER (PARTITION BY encounter_id ORDER BY ingested_at DESC, file_id DESC, {LATEST_TIE_BREAK}) AS rn
  FROM lines)
SELECT {CLEAN_COLUMN_LIST}, file_id, ingested_at, versions FROM ranked WHERE rn = 1
"""

RESEND_CHANGES_SQL = f"""
WITH lines AS (
  SELECT {int_text('encounter_id', 'BIGINT')} AS encounter_id, file_id, ingested_at, readmitted, time_in_hospital
  FROM ({VALID_RAW})),
ranked AS (
  SELECT *, count(DISTINCT file_id) OVER (PARTITION BY encounter_id) AS files,
         row_number() OVER (PARTITION BY encounter_id ORDER BY ingested_at ASC, file_id ASC, readmitted ASC NULLS FIRST, time_in_hospital ASC NULLS FIRST) AS first_rn,
         row_number() OVER (PARTITION BY encounter_id ORDER BY ingested_at DESC, file_id DESC, readmitted DESC NULLS LAST, time_in_hospital DESC NULLS LAST) AS last_rn
  FROM lines),
f AS (SELECT * FROM ranked WHERE first_rn = 1 AND files >= 2),
l AS (SELECT * FROM ranked WHERE last_rn = 1 AND files >= 2)
SELECT f.encounter_id, f.readmitted AS first_readmitted, l.readmitted AS latest_readmitted,
       f.time_in_hospital AS first_time_in_hospital, l.time_in_hospital AS latest_time_in_hospital,
       f.readmitted IS DISTINCT FROM l.readmitted AS outcome_changed
FROM f JOIN l ON f.encounter_id = l.encounter_id
"""

DEPARTMENT_KPI_DRIFT_SQL = f"""
WITH snap AS (
  SELECT medical_specialty, count(*) AS v, count(*) FILTER (WHERE {R30}) AS r
  FROM ({STANDARDIZED}) GROUP BY 1),
cur AS (
  SELECT CASE WHEN medical_specialty IS NULL OR medical_specialty = '?' THEN 'Unknown'
              ELSE trim(medical_specialty, ' ') END AS medical_specialty,
         count(*) AS v, count(*) FILTER (WHERE {R30}) AS r
  FROM ({LATEST_ENCOUNTER_VERSIONS_SQL}) GROUP BY 1),
j AS (
  SELECT coalesce(s.medical_specialty, c.medical_specialty) AS medical_specialty,
         coalesce(s.v, 0) AS snapshot_visits, coalesce(c.v, 0) AS current_visits,
         {pct('s.r', 's.v')} AS snapshot_rate_pct, {pct('c.r', 'c.v')} AS current_rate_pct
  FROM snap s FULL OUTER JOIN cur c ON s.medical_specialty = c.medical_specialty)
SELECT medical_specialty, CAST(snapshot_visits AS BIGINT) AS snapshot_visits,
       CAST(current_visits AS BIGINT) AS current_visits, snapshot_rate_pct, current_rate_pct,
       {half_up('current_rate_pct - snapshot_rate_pct', 1)} AS rate_change_pct
FROM j
"""

LABELLED_ENCOUNTERS_SQL = f"""
WITH c AS (
  SELECT encounter_id, {int_text('admission_type_id')} AS admission_type_id,
         discharge_disposition_id, admission_source_id FROM encounter_clean),
adm AS (SELECT DISTINCT code, label FROM code_lookup WHERE code_set = 'admission_type'),
dd AS (SELECT DISTINCT code, label FROM code_lookup WHERE code_set = 'discharge_disposition'),
src AS (SELECT DISTINCT code, label FROM code_lookup WHERE code_set = 'admission_source')
SELECT c.encounter_id, c.admission_type_id, adm.label AS admission_type,
       c.discharge_disposition_id, dd.label AS discharge_disposition,
       c.admission_source_id, src.label AS admission_source
FROM c LEFT JOIN adm ON c.admission_type_id = adm.code
       LEFT JOIN dd ON c.discharge_disposition_id = dd.code
       LEFT JOIN src ON c.admission_source_id = src.code
"""

DUPLICATE_CLEANED_KEYS_SQL = """
SELECT encounter_id, count(*) AS row_count FROM encounter_clean GROUP BY 1 HAVING count(*) > 1
"""

REPEAT_PATIENTS_SQL = """
SELECT patient_nbr, count(*) AS row_count, count(DISTINCT encounter_id) AS encounter_count
FROM encounter_clean WHERE patient_nbr IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

DUPLICATE_ENCOUNTER_KEYS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM encounter_raw WHERE encounter_id IS NOT NULL),
n AS (SELECT encounter_id, count(*) AS line_count, count(DISTINCT file_id) AS file_count
      FROM encounter_raw WHERE encounter_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
d AS (SELECT encounter_id, count(*) AS distinct_line_count FROM lines GROUP BY 1)
SELECT n.encounter_id, n.line_count, n.file_count, d.distinct_line_count
FROM n JOIN d ON n.encounter_id = d.encounter_id
"""

ADMISSION_JOIN_COVERAGE_SQL = f"""
WITH j AS (
  SELECT s.admission_type_id, d.label
  FROM ({STANDARDIZED}) s LEFT JOIN ({ADMISSION_DIM}) d ON s.admission_type_id = d.code)
SELECT count(*) AS total_rows, count(*) FILTER (WHERE label IS NOT NULL) AS matched_rows,
       count(*) FILTER (WHERE admission_type_id IS NULL) AS unparsed_rows,
       count(*) - count(*) FILTER (WHERE label IS NOT NULL) AS unmatched_rows,
       CAST(count(*) FILTER (WHERE label IS NOT NULL) AS DOUBLE) / NULLIF(count(*), 0) AS matched_share
FROM j
"""

RAW_LINES_PER_ENCOUNTER = f"""
SELECT {int_text('encounter_id', 'BIGINT')} AS encounter_id, count(*) AS lines
FROM ({VALID_RAW}) GROUP BY 1
"""

RAW_RECOVERY_COVERAGE_SQL = f"""
WITH j AS (
  SELECT coalesce(r.lines, 0) AS lines
  FROM encounter_clean c LEFT JOIN ({RAW_LINES_PER_ENCOUNTER}) r ON c.encounter_id = r.encounter_id)
SELECT count(*) AS clean_rows, count(*) FILTER (WHERE lines >= 1) AS matched_rows,
       count(*) FILTER (WHERE lines = 0) AS unmatched_rows,
       count(*) FILTER (WHERE lines >= 2) AS multi_matched_rows,
       CAST(coalesce(sum(greatest(lines, 1)), 0) AS BIGINT) AS enriched_rows
FROM j
"""

RECONCILE_KPI_COUNTS_SQL = f"""
SELECT 'avg_length_of_stay_by_department' AS table_name,
       CAST((SELECT sum(total_visits) FROM ({AVG_LENGTH_OF_STAY_BY_DEPARTMENT_SQL})) AS BIGINT) AS kpi_total,
       (SELECT count(*) FROM encounter_clean) AS source_rows
UNION ALL
SELECT 'patient_volume_by_admission_type',
       CAST((SELECT sum(total_visits) FROM ({PATIENT_VOLUME_BY_ADMISSION_TYPE_SQL})) AS BIGINT),
       (SELECT count(*) FROM encounter_clean)
UNION ALL
SELECT 'readmission_by_age',
       CAST((SELECT sum(total_patients) FROM ({READMISSION_BY_AGE_SQL})) AS BIGINT),
       (SELECT count(*) FROM ({ENRICHED}))
UNION ALL
SELECT 'readmission_by_insulin',
       CAST((SELECT sum(total_patients) FROM ({READMISSION_BY_INSULIN_SQL})) AS BIGINT),
       (SELECT count(*) FROM ({ENRICHED}))
"""
RECONCILE_KPI_COUNTS_SQL = f"SELECT *, kpi_total = source_rows AS balanced FROM ({RECONCILE_KPI_COUNTS_SQL})"

FILE_ROW_RECONCILIATION_SQL = f"""
WITH per_file AS (
  SELECT file_id, count(*) AS landed_lines,
         count(*) FILTER (WHERE regexp_matches(encounter_id, '{INTEGER_RE}')) AS valid_lines,
         count(DISTINCT {int_text('encounter_id', 'BIGINT')}) AS distinct_encounters
  FROM encounter_raw GROUP BY file_id)
SELECT l.file_id, l.declared_rows,
       CAST(coalesce(p.landed_lines, 0) AS BIGINT) AS landed_lines,
       CAST(coalesce(p.valid_lines, 0) AS BIGINT) AS valid_lines,
       CAST(coalesce(p.distinct_encounters, 0) AS BIGINT) AS distinct_encounters,
       CASE WHEN l.purged_at IS NOT NULL THEN 'purged'
            WHEN l.declared_rows IS NULL THEN 'undeclared'
            WHEN l.declared_rows = coalesce(p.distinct_encounters, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM landing_files l LEFT JOIN per_file p ON l.file_id = p.file_id
"""

QUARANTINE_BAD_RAW_LINES_SQL = f"""
WITH r AS (
  SELECT e.encounter_id, e.file_id, e.ingested_at, e.time_in_hospital, e.admission_type_id, d.label
  FROM encounter_raw e LEFT JOIN ({ADMISSION_DIM}) d ON {int_text('e.admission_type_id')} = d.code),
c AS (
  SELECT encounter_id, file_id, ingested_at,
         CASE WHEN encounter_id IS NULL OR NOT regexp_matches(encounter_id, '{INTEGER_RE}') THEN 'bad_encounter_id'
              WHEN time_in_hospital IS NOT NULL AND time_in_hospital <> '?'
                   AND (NOT regexp_matches(time_in_hospital, '{DECIMAL_RE}') OR {dec_text('time_in_hospital')} < 0)
                THEN 'bad_length_of_stay'
              WHEN admission_type_id IS NOT NULL AND label IS NULL THEN 'unlabelled_admission_type'
         END AS reason
  FROM r)
SELECT * FROM c WHERE reason IS NOT NULL
"""

SPECIALTY_VARIANTS_SQL = r"""
WITH v AS (
  SELECT medical_specialty AS raw_value, count(*) AS lines,
         lower(regexp_replace(medical_specialty, '^[ \t\x{00A0}]+|[ \t\x{00A0}]+$', '', 'g')) AS folded_value
  FROM encounter_raw WHERE medical_specialty IS NOT NULL GROUP BY 1)
SELECT folded_value, raw_value, lines FROM v
WHERE folded_value IN (SELECT folded_value FROM v GROUP BY 1 HAVING count(*) >= 2)
"""

RAW_COLUMNS = (*RAW_TEXT_COLUMNS, "file_id", "ingested_at")


def _profile_part(col: str) -> str:
    missing = f'"{col}" IS NULL' + (f" OR \"{col}\" = '?'" if col in RAW_TEXT_COLUMNS else "")
    return (
        f"SELECT '{col}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {missing}) AS missing_count, "
        f"CAST(count(*) FILTER (WHERE {missing}) AS DOUBLE) / NULLIF(count(*), 0) AS missing_share, "
        f'count(DISTINCT CASE WHEN NOT ({missing}) THEN "{col}" END) AS distinct_count FROM encounter_raw'
    )


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_part(c) for c in RAW_COLUMNS)

NUMERIC_TEXT_COLUMNS = (
    "time_in_hospital admission_type_id discharge_disposition_id admission_source_id num_lab_procedures "
    "num_procedures num_medications number_outpatient number_emergency number_inpatient number_diagnoses"
).split()


def _range_part(col: str) -> str:
    value = dec_text(col)
    return (
        f"SELECT '{col}' AS column_name, count({value}) AS parsed_count, "
        f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} <> '?' AND NOT regexp_matches({col}, '{DECIMAL_RE}')) "
        f"AS unparsed_count, min({value}) AS min_value, max({value}) AS max_value, "
        f"count(*) FILTER (WHERE {value} < 0) AS negative_count FROM encounter_raw"
    )


NUMERIC_RANGE_PROFILE_SQL = "\nUNION ALL\n".join(_range_part(c) for c in NUMERIC_TEXT_COLUMNS)

CLEANED_LAYER_UPSERT_SQL = f"""
WITH lines AS (SELECT {CLEANED_SELECT}, file_id, ingested_at FROM ({VALID_RAW})),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id
                                 ORDER BY ingested_at DESC, file_id DESC, {LATEST_TIE_BREAK}) AS rn
    FROM lines) WHERE rn = 1),
snap AS (SELECT DISTINCT {CLEAN_COLUMN_LIST} FROM encounter_clean)
SELECT {CLEAN_COLUMN_LIST} FROM latest
UNION ALL
SELECT {CLEAN_COLUMN_LIST} FROM snap WHERE encounter_id NOT IN (SELECT encounter_id FROM latest)
"""

STREAM_RAW_TO_CLEANED_SQL = f"""
SELECT {CLEANED_SELECT}, file_id, ingested_at FROM (SELECT DISTINCT * FROM ({VALID_RAW}))
"""

STREAM_DEPARTMENT_COUNTS_SQL = f"""
SELECT CASE WHEN medical_specialty IS NULL OR medical_specialty = '?' THEN 'Unknown'
            ELSE trim(medical_specialty, ' ') END AS medical_specialty,
       count(*) AS total_visits,
       count(*) FILTER (WHERE {R30}) AS readmit_30_day_count,
       count(*) FILTER (WHERE {ANY}) AS any_readmit_count
FROM ({LATEST_ENCOUNTER_VERSIONS_SQL}) GROUP BY 1
"""

STREAM_DAILY_LANDING_VOLUME_SQL = f"""
SELECT date_trunc('day', ingested_at AT TIME ZONE 'UTC') AS day_start, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(encounter_id, '{INTEGER_RE}')) AS valid_lines,
       count(DISTINCT file_id) AS files
FROM encounter_raw GROUP BY 1
"""


def with_clean_from(sql: str, clean_rows_sql: str) -> str:
    """`sql` with the cleaned table replaced by the rows of another statement."""
    return sql.replace("FROM encounter_clean", f"FROM ({clean_rows_sql}) AS encounter_clean")


def curated_counts(clean_rows_sql: str | None = None) -> str:
    """(table_name, row_count) of the five curated tables, optionally over other cleaned rows."""
    parts = []
    for name, stmt in (
        ("avg_length_of_stay_by_department", AVG_LENGTH_OF_STAY_BY_DEPARTMENT_SQL),
        ("patient_volume_by_admission_type", PATIENT_VOLUME_BY_ADMISSION_TYPE_SQL),
        ("readmission_by_department", READMISSION_BY_DEPARTMENT_SQL),
        ("readmission_risk_profile", READMISSION_RISK_PROFILE_SQL),
        ("readmission_by_age", READMISSION_BY_AGE_SQL),
    ):
        body = stmt if clean_rows_sql is None else with_clean_from(stmt, clean_rows_sql)
        parts.append(f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({body})) AS row_count")
    return "\nUNION ALL\n".join(parts)


_CURATED_COUNTS = curated_counts()
OPERATIONAL_KPI_JOB_SQL = f"SELECT * FROM ({_CURATED_COUNTS}) WHERE table_name IN ('avg_length_of_stay_by_department', 'patient_volume_by_admission_type')"
READMISSION_KPI_JOB_SQL = f"SELECT * FROM ({_CURATED_COUNTS}) WHERE table_name NOT IN ('avg_length_of_stay_by_department', 'patient_volume_by_admission_type')"
RAW_TO_CURATED_REFRESH_SQL = (
    f"SELECT 'encounter_cleaned' AS table_name, (SELECT count(*) FROM ({BUILD_CLEANED_LAYER_ROWS_SQL})) AS row_count"
    f"\nUNION ALL\n{curated_counts(BUILD_CLEANED_LAYER_ROWS_SQL)}"
)
EVENT_DRIVEN_CURATED_REFRESH_SQL = curated_counts(CLEANED_LAYER_UPSERT_SQL)
BUILD_CLEANED_LAYER_SQL = BUILD_CLEANED_LAYER_ROWS_SQL

LATE_FILE_REPORT_SQL = """
WITH f AS (SELECT * FROM landing_files WHERE file_kind = 'full')
SELECT a.file_id, a.sender, a.extract_to, a.landed_at,
       CAST(epoch_us(a.landed_at) - epoch_us(a.extract_to) AS DOUBLE) / 86400000000 AS lateness_days,
       count(*) AS overtaken_by
FROM f a JOIN f b ON b.extract_to > a.extract_to AND b.landed_at < a.landed_at
GROUP BY a.file_id, a.sender, a.extract_to, a.landed_at
"""

DEPARTMENT_RESOURCE_USE_SQL = f"""
WITH s AS (
  SELECT CASE WHEN medical_specialty IS NULL OR medical_specialty = '?' THEN 'Unknown' ELSE trim(medical_specialty, ' ') END AS medical_specialty,
         {dec_text('time_in_hospital')} AS stay, num_lab_procedures, num_procedures, num_medications
  FROM encounter_clean),
d AS (
  SELECT medical_specialty, count(*) AS total_visits, coalesce(sum(stay), 0) AS bed_days, avg(num_lab_procedures) AS avg_lab_procedures,
         avg(num_procedures) AS avg_procedures, avg(num_medications) AS avg_medications
  FROM s GROUP BY medical_specialty)
SELECT medical_specialty, total_visits, bed_days, total_visits / NULLIF(sum(total_visits) OVER (), 0) AS visit_share,
       bed_days / NULLIF(sum(bed_days) OVER (), 0) AS bed_day_share, avg_lab_procedures, avg_procedures, avg_medications
FROM d
"""

DEPARTMENT_KPIS_AS_OF_SQL = f"""
WITH lines AS (SELECT {CLEANED_SELECT}, file_id, ingested_at FROM ({VALID_RAW})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY encounter_id, ingested_at ORDER BY file_id DESC, {LATEST_TIE_BREAK}) AS rn FROM lines),
history AS (
  SELECT CASE WHEN medical_specialty IS NULL OR medical_specialty = '?' THEN 'Unknown' ELSE trim(medical_specialty, ' ') END AS medical_specialty,
         {dec_text('time_in_hospital')} AS stay, readmitted, ingested_at AS valid_from,
         lead(ingested_at) OVER (PARTITION BY encounter_id ORDER BY ingested_at) AS valid_to
  FROM ranked WHERE rn = 1),
ends AS (SELECT date_trunc('month', min(valid_from) + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND) AS first_month,
                date_trunc('month', max(valid_from) + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND) AS last_month FROM history),
moments AS (SELECT unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS as_of FROM ends)
SELECT as_of, medical_specialty, count(*) AS total_visits, {half_up('avg(stay)', 2)} AS avg_los_days,
       count(*) FILTER ({R30}) AS readmit_30_day_count, {pct(f'count(*) FILTER ({R30})', 'count(*)')} AS readmit_30_day_rate_pct
FROM moments JOIN history ON valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)
GROUP BY as_of, medical_specialty
"""
