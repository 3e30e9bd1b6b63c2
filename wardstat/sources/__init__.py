"""Readers and writers for the raw, cleaned and curated layers."""

from wardstat.sources.tables import (
    CLEAN_SCHEMA,
    CODE_LOOKUP_SCHEMA,
    LANDING_FILES_SCHEMA,
    RAW_SCHEMA,
    EncounterTables,
    read_table,
)
from wardstat.sources.csv import read_csv
from wardstat.sources.sinks import publish_table, register_table, write_table

__all__ = [
    "CLEAN_SCHEMA",
    "CODE_LOOKUP_SCHEMA",
    "LANDING_FILES_SCHEMA",
    "RAW_SCHEMA",
    "EncounterTables",
    "read_csv",
    "publish_table",
    "read_table",
    "register_table",
    "write_table",
]
