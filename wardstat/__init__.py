"""wardstat: hospital-encounter KPIs as Spark DataFrame jobs.

The package turns landed encounter extracts into a cleaned layer and a set of
curated KPI tables (length of stay, admission volume, readmission rates, cohort
risk, efficiency scores, excess over a benchmark), plus the audits, data-quality
checks, incremental loads and streams that keep those tables trustworthy.

Layout:
    functions/  column expressions (text parsing, rounding, outcome predicates)
    sources/    table readers, CSV reader, Parquet sinks, catalog registration
    operators/  reusable DataFrame -> DataFrame transformations
    plans/      the encounter domain: standardization, KPIs, insights, audits, jobs
    streaming/  Structured Streaming loads and monitors
    entrypoints module: one function per published query, taking (spark, table_root)
"""

__version__ = "0.1.0"
