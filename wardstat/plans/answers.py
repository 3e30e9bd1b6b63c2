"""SQL statements asked of the registered curated tables after a KPI run, each answer kept as a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wardstat.sources.sinks import publish_table

EXCESS_READMISSIONS_SQL = """
SELECT medical_specialty, total_visits, readmit_30_day_rate_pct, readmit_30_day_count,
       round((readmit_30_day_rate_pct - 7.9D) / 100 * total_visits, 0) AS excess_readmissions
FROM readmission_by_department
WHERE readmit_30_day_rate_pct > 7.9D AND total_visits >= 500
"""

#: Asked by default: the questions of `wardstat.plans.insights`, as SQL.
STATEMENTS = {
    "excess_readmissions": EXCESS_READMISSIONS_SQL,
    "total_excess_readmissions": f"""
SELECT sum(excess_readmissions) AS total_excess_readmissions, count(*) AS departments_above_benchmark
FROM ({EXCESS_READMISSIONS_SQL})
""",
    "efficiency_bands": """
SELECT medical_specialty, total_visits, avg_los_days, readmit_30_day_rate_pct, efficiency_score,
       CASE WHEN efficiency_score >= 80 THEN 'High Efficiency'
            WHEN efficiency_score >= 50 THEN 'Medium Efficiency'
            ELSE 'Low Efficiency' END AS efficiency_band
FROM readmission_by_department
WHERE total_visits >= 500
""",
    "age_ranking": "SELECT age, total_patients, readmit_30_day_count, readmit_30_day_rate_pct FROM readmission_by_age",
    "highest_risk_cohorts": """
SELECT age, insulin, total_patients, readmit_30_day_rate_pct
FROM readmission_risk_profile
WHERE insulin IN ('Up', 'Down') AND total_patients >= 100
ORDER BY readmit_30_day_rate_pct DESC NULLS LAST, age NULLS FIRST, insulin NULLS FIRST
LIMIT 10
""",
    "compare_departments": """
SELECT medical_specialty, total_visits, avg_los_days, readmit_30_day_rate_pct, efficiency_score
FROM readmission_by_department
WHERE medical_specialty IN ('Cardiology', 'ObstetricsandGynecology', 'Nephrology', 'InternalMedicine',
                            'Family/GeneralPractice', 'Emergency/Trauma')
""",
}


def answer_statements(
    spark: SparkSession, statements: Mapping[str, str], database: str, output_root: str, answers: str = "curated_answers"
) -> DataFrame:
    """Run each statement on the tables of `database`, by their plain names, and store its rows as table `<answers>.<name>`.

    Returns (statement_name, status, row_count). A statement that can't be run is
    'failed', and the others go on. Statements can only read: each runs as a subquery.
    """
    report = []
    before = spark.catalog.currentDatabase()
    for name, text in statements.items():
        try:
            spark.catalog.setCurrentDatabase(database)
            try:
                rows = spark.sql(f"SELECT * FROM (\n{text.strip().rstrip(';')}\n)")
            finally:
                spark.catalog.setCurrentDatabase(before)
            report.append((name, "ok", publish_table(spark, rows, output_root, answers, name)))
        except PySparkException:
            report.append((name, "failed", None))
    return spark.createDataFrame(report, "statement_name string, status string, row_count bigint")
